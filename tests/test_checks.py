import pytest

from relata.plans import checks
from tests.oracle import assert_matches

CASES = [
    (checks.missing_required, checks.MISSING_REQUIRED_SQL,
     [("table_name", "string"), ("column_name", "string"), ("nulls", "bigint")]),
    (checks.duplicate_emails, checks.DUPLICATE_EMAILS_SQL,
     [("email_key", "string"), ("users", "bigint"), ("first_id", "bigint")]),
    (checks.catalog_prefix_duplicates, checks.CATALOG_PREFIX_DUPLICATES_SQL,
     [("prefix", "string"), ("catalogs", "bigint"), ("first_id", "bigint")]),
    (checks.orphan_references, checks.ORPHAN_REFERENCES_SQL,
     [("table_name", "string"), ("column_name", "string"), ("orphans", "bigint")]),
    (checks.self_friend_requests, checks.SELF_FRIEND_REQUESTS_SQL,
     [("initiator_user_id", "bigint"), ("target_user_id", "bigint"), ("status", "string"),
      ("requested_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
    (checks.domain_violations, checks.DOMAIN_VIOLATIONS_SQL, [("rule", "string"), ("violations", "bigint")]),
    (checks.restrict_user_delete, checks.RESTRICT_USER_DELETE_SQL, [("user_id", "bigint"), ("child_rows", "bigint")]),
]


@pytest.mark.parametrize("job,sql,dtypes", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, dtypes):
    df = job(spark, data_dir)
    assert df.dtypes == dtypes
    assert_matches(df, data_dir, sql)


def test_unique_key_ignores_nulls(spark):
    from pyspark.sql import functions as F

    from relata.operators.integrity import duplicate_keys

    df = spark.createDataFrame([(1, None), (2, None), (3, "a"), (4, "A "), (5, "b")], "id long, k string")
    got = duplicate_keys(df, F.lower(F.trim("k")), "id", "key", "n").collect()
    assert [tuple(r) for r in got] == [("a", 2, 3)]

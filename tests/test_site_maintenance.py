from relata.plans.maintenance import SITE_MAINTENANCE_SQL, site_maintenance
from relata.sources.store import TableStore
from tests.oracle import assert_matches


def test_tables_last_and_are_replaced(spark, data_dir, tmp_path):
    for _ in range(2):
        report = site_maintenance(spark, data_dir, store=TableStore.open(spark, str(tmp_path)))
        assert_matches(report, data_dir, SITE_MAINTENANCE_SQL)
    later = TableStore.open(spark, str(tmp_path))
    assert {r["table_name"]: r["rows_after"] for r in report.collect()} == {
        name: later.read(name).count() for name in ("messages", "forum_messages", "profiles")
    }
    assert later.read("profiles").where("birthday > '2007-01-01' and is_active is distinct from false").count() == 0

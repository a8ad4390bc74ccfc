import pytest

from relata.sources.catalog import recreate_namespace
from relata.sources.store import new_folder


def test_only_marked_namespaces_are_recreated(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    recreate_namespace(spark, "marked_elsewhere")
    try:
        # A later session has a shared folder of its own.
        spark.sparkContext.setCheckpointDir(str(tmp_path))
        location = recreate_namespace(spark, "marked_elsewhere", "again")
        assert str(tmp_path) in location
    finally:
        spark.sparkContext.setCheckpointDir(before)
    spark.sql(f"CREATE NAMESPACE foreign_made LOCATION '{new_folder(spark, 'foreign')}'")
    with pytest.raises(RuntimeError):
        recreate_namespace(spark, "foreign_made")
    assert spark.catalog.databaseExists("foreign_made")
    spark.sql("DROP NAMESPACE foreign_made")

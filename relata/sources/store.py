"""Versioned Parquet tables in the cluster's shared folder.

Parquet files cannot be updated in place, so every change to a table is
written as new files and published as a new version: the list of data
folders (segments) a reader scans.  A rewrite publishes one new segment; an
append publishes the previous segments plus one new segment, so appending
never rewrites old data and readers of the previous version never see a
half-written append.  Nothing is ever deleted: a failed job leaves the
previous version current, and a rerun simply adds a version.  Writing a
result and reading it back also cuts the lineage of a long plan, so a lost
executor only recomputes from the last written table.

All folders live under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition columns of a checked write: the table's name, and "passed" or the
# name of the broken rule.
TABLE_COLUMN = "table_name"
CHECK_COLUMN = "check"
PASSED = "passed"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Only a local session without the setting gets a private temporary folder;
    on a cluster the setting is required, since executors on other machines
    must see what the job writes.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: only the session's settings are visible.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="relata-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder path under the shared folder."""
    return f"{scratch_root(spark)}/relata/{label}-{uuid.uuid4().hex[:12]}"


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("schema", T.StringType()),
        T.StructField("checked", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


class TableStore:
    """Named tables kept as numbered Parquet versions under one root folder.

    A store made with ``durable=True`` (or by :meth:`open`) also writes one
    manifest entry per published version under ``<root>/_manifest``, so a
    later process can find the newest version of every table; others keep
    their version pointers in the driver only.
    """

    def __init__(self, spark: SparkSession, root: str, durable: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.durable = durable
        self._version: dict[str, int] = {}
        self._schema: dict[str, T.StructType] = {}
        self._data: dict[tuple[str, int], tuple[str, ...]] = {}
        self._checked: dict[tuple[str, int], str] = {}
        self._token: dict[tuple[str, int], str] = {}

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "TableStore":
        """A store in a fresh folder of its own for one run of ``job``."""
        return cls(spark, new_folder(spark, job))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "TableStore":
        """A durable store at ``root``, continuing from the newest published versions."""
        store = cls(spark, root, durable=True)
        try:
            rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{store.root}/_manifest/*").collect()
        except AnalysisException:
            rows = []
        newest: dict[str, T.Row] = {}
        for r in rows:
            best = newest.get(r["table"])
            if best is None or (r["version"], r["published_at"]) > (best["version"], best["published_at"]):
                newest[r["table"]] = r
        for name, r in newest.items():
            schema = T.StructType.fromJson(json.loads(r["schema"]))
            store._publish(name, r["version"], schema, tuple(r["folders"]), record=False)
            if r["checked"]:
                store._checked[(name, r["version"])] = r["checked"]
        return store

    @classmethod
    def site(cls, spark: SparkSession) -> "TableStore":
        """The site's lasting tables, in the session's warehouse folder."""
        return cls.open(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/relata")

    def path(self, name: str, version: int | None = None) -> str:
        """The folder written for a version; a random token keeps two stores
        opened on the same root (say, by a rerun) from ever sharing a folder."""
        v = self._version[name] if version is None else version
        if (name, v) not in self._token:
            self._token[(name, v)] = uuid.uuid4().hex[:8]
        return f"{self.root}/{name}/v{v:04d}-{self._token[(name, v)]}"

    def versions(self, name: str) -> int:
        return self._version.get(name, 0)

    def schema(self, name: str) -> T.StructType:
        return self._schema[name]

    def segments(self, name: str, version: int | None = None) -> tuple[str, ...]:
        """The data folders making up a version of ``name``."""
        v = self._version[name] if version is None else version
        return self._data[(name, v)]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        folders = self.segments(name, version)
        if not folders:
            return self.spark.createDataFrame([], self._schema[name])
        return self.spark.read.schema(self._schema[name]).parquet(*folders)

    def _next(self, name: str) -> tuple[int, str]:
        version = self._version.get(name, 0) + 1
        return version, self.path(name, version)

    def _publish(
        self,
        name: str,
        version: int,
        schema: T.StructType,
        folders: tuple[str, ...],
        checked: str | None = None,
        record: bool = True,
    ) -> None:
        if self.durable and record:
            # One new folder per entry: concurrent writers never share an output folder.
            entry = [(name, version, list(folders), schema.json(), checked, dt.datetime.now())]
            self.spark.createDataFrame(entry, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
                f"{self.root}/_manifest/{name}-v{version:04d}-{uuid.uuid4().hex[:8]}"
            )
        self._version[name] = version
        self._schema[name] = schema
        self._data[(name, version)] = folders

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        version, path = self._next(name)
        df.write.mode("errorifexists").parquet(path)
        self._publish(name, version, df.schema, (path,))
        return self.read(name)

    def adopt(self, name: str, schema: T.StructType, *folders: str) -> DataFrame:
        """Publish existing Parquet files as the next version of ``name``; nothing is copied."""
        self._publish(name, self._version.get(name, 0) + 1, schema, folders)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a version of ``name`` with the rows of ``df`` added.

        Columns are matched by name and cast to the table's types; the
        schema does not change.  Only the new rows are written.
        """
        if name not in self._version:
            return self.write(name, df)
        target = self._schema[name]
        version, path = self._next(name)
        df.select([df[f.name].cast(f.dataType).alias(f.name) for f in target.fields]).write.mode(
            "errorifexists"
        ).parquet(path)
        self._publish(name, version, target, self.segments(name) + (path,))
        return self.read(name)

    def truncate(self, name: str) -> DataFrame:
        """Publish an empty version of ``name`` with the same schema; nothing is written."""
        version, _ = self._next(name)
        self._publish(name, version, self._schema[name], ())
        return self.read(name)

    def write_checked(
        self, name: str, df: DataFrame, failed_rule: Column, columns: list[str] | None = None
    ) -> dict[str, int]:
        """Write clean rows as ``name`` and keep failing rows as its quarantine, in one pass.

        ``failed_rule`` names the first rule a row breaks, NULL if none.  The
        rows are written once, partitioned by ``table_name`` and a ``check``
        column whose value is ``passed`` or the rule; the clean table is the
        ``passed`` partition and :meth:`quarantine` reads the rest.  Only ``columns``
        (default: all) are written.  Returns the number of rows per check
        value.
        """
        columns = columns or df.columns
        version, path = self._next(name)
        checked = df.select(
            *columns, F.lit(name).alias(TABLE_COLUMN), F.coalesce(failed_rule, F.lit(PASSED)).alias(CHECK_COLUMN)
        )
        checked.write.mode("errorifexists").partitionBy(TABLE_COLUMN, CHECK_COLUMN).parquet(path)
        counts = {
            r[CHECK_COLUMN]: r["count"]
            for r in self._checked_rows(path, df.select(*columns).schema).groupBy(CHECK_COLUMN).count().collect()
        }
        clean = (f"{path}/{TABLE_COLUMN}={name}/{CHECK_COLUMN}={PASSED}",) if counts.get(PASSED) else ()
        self._checked[(name, version)] = path
        self._publish(name, version, df.select(*columns).schema, clean, checked=path)
        return counts

    def _checked_rows(self, path: str, schema: T.StructType) -> DataFrame:
        extra = [T.StructField(TABLE_COLUMN, T.StringType()), T.StructField(CHECK_COLUMN, T.StringType())]
        return self.spark.read.schema(T.StructType(schema.fields + extra)).parquet(path)

    def quarantine(self, name: str) -> DataFrame:
        """Rows of the last checked write of ``name`` that broke a rule, with
        ``table_name`` and the broken rule in ``check``."""
        path = self._checked[(name, self._version[name])]
        return self._checked_rows(path, self._schema[name]).where(F.col(CHECK_COLUMN) != PASSED)


def materialize(spark: SparkSession, df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Used where a plan is read twice or holds values that must not be
    recomputed differently (such as row tags), and to cut long lineage.
    """
    path = new_folder(spark, f"stage-{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(spark: SparkSession, df: DataFrame, *order: Column) -> DataFrame:
    """``df``, written with a column ``_row`` that differs for every row and sorts by ``order`` first.

    Decisions about rows can be joined back by it, also where ids are null or repeated.
    """
    key = F.struct(*[c.alias(f"by{i}") for i, c in enumerate(order)], F.monotonically_increasing_id().alias("number"))
    return materialize(spark, df.withColumn("_row", key), "rows")

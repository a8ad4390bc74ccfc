"""Weighted shards chosen by rendezvous hashing: a record stays where it is when others come or go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.ordering import number_rows
from relata.sources.store import materialize

SHARDS = 8


def shard_of(key: Column, weights: dict[int, float]) -> Column:
    """The shard with the highest score for ``key``; each gets a share of the keys in proportion to its weight.

    A shard's score depends on the key, the shard and its own weight only.
    So a new or heavier shard takes keys into itself, a removed or lighter one
    gives up its own, and no key moves between others.  Equal keys, nulls
    included, go to the same shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in weights.items()])

    def score(shard: Column) -> Column:
        # The upper 52 bits of the hash, as a number between 0 and 1 that is neither.
        even = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["shard"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-shard["weight"] / F.ln(even)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def place(rows: DataFrame, key_col: str, weights: dict[int, float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Slots follow the key, nulls first.  Repeated rows get slots of their own.
    Columns that are already named so are replaced.  Numbering sorts the rows
    over many tasks, however large a shard is.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("record")
    placed = rows.select(kept, F.col(key_col).alias("key"), shard_of(F.col(key_col), weights).alias("shard"))
    numbered = number_rows(placed, [F.col("shard"), F.col("key"), F.xxhash64("record")], "slot", -1)
    # One row per shard.
    first = materialize(rows.sparkSession, numbered.groupBy("shard").agg(F.min("slot").alias("first")), "shards")
    joined = numbered.join(F.broadcast(first), "shard")
    return joined.select("record.*", "shard", (F.col("slot") - F.col("first")).alias("slot"))


def write_shards(rows: DataFrame, key_col: str, weights: dict[int, float], folder: str, files: int = 1) -> None:
    """Write the rows to ``folder``, one subfolder ``shard=N`` of up to ``files`` Parquet files per shard.

    The folder must be new.  ``files`` should leave each at some hundred megabytes.
    """
    placed = rows.withColumn("shard", shard_of(F.col(key_col), weights))
    part = F.pmod(F.xxhash64(F.col(key_col).cast("string"), F.lit("file")), F.lit(files))
    placed.repartition(len(weights) * files, "shard", part).write.mode("errorifexists").partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, its place there, and its shard if there were one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = place(rows, "doc_id", dict.fromkeys(range(shards), 1.0))
    grown = shard_of(F.col("doc_id"), dict.fromkeys(range(shards + 1), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))

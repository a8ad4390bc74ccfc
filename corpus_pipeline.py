"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage
before it kept.  All but the last return the columns of ``docs``; where a
stage changes a text, ``n_chars`` follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.carried import packed, unpacked
from relata.llm.decontamination import find_items
from relata.llm.line_dedup import without_repeated_lines
from relata.llm.quality import judged, measured
from relata.llm.simhash import near_duplicates
from relata.llm.unigram_codec import default_vocabulary, encode_documents
from relata.sources.store import materialize, with_row_keys

MOST_BENCHMARK_SHARE = 0.5


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    read = ("text", "lang", "source")
    rows = materialize(spark, measured(packed(docs, *read)), "quality")
    return unpacked(judged(rows).where("kept"), docs.columns, *read)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repeated lines, and documents of which nothing but white space is left."""
    return _counted(without_repeated_lines(docs)).where(F.col("text").rlike(r"[^ \t-\r]"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, or one without an id if none has any."""
    rows = with_row_keys(spark, packed(docs, "doc_id", "text"), F.col("doc_id").isNull(), F.col("doc_id"))
    kept = near_duplicates(rows, "_row").where("id = component").select(F.col("id").alias("_row"))
    return unpacked(rows.join(kept, "_row", "left_semi"), docs.columns, "doc_id", "text")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that largely consist of them."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    # The search hands on whatever is given as the id: here all other columns, so that nothing has to be joined back.
    found = find_items(packed(docs, "text"), items, "others")
    kept = found.where(F.col("n_hit") <= MOST_BENCHMARK_SHARE * F.col("n_words"))
    cleaned = _counted(kept.select(F.col("id").alias("others"), F.col("clean_text").alias("text")))
    return unpacked(cleaned, docs.columns, "text", "n_chars")


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as vocabulary pieces, each checked by decoding it."""
    encoded = encode_documents(docs, default_vocabulary())
    return encoded.select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces", "restored")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("SentencePiece encoding and decoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs

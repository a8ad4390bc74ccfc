"""Quality rules whose limits follow each language and source.

Everything here is built-in column expressions: one scan measures the texts,
mergeable quantile sketches describe every measure per language and source,
and a join on those two columns brings the limits back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.sources.store import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each ratio with the count that it is a share of.
RATIOS = {
    "symbols_per_word": "n_words",
    "upper_share": "word_chars",
    "dup_line_share": "n_lines",
    "repeat_share": "n_words",
    "word_length": "n_words",
}
LEAST_WORDS = 50


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def _repeated_words(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Count the words lying in three-word windows that occur at least twice in their text.

    Sorting the windows' hashes with their places puts equal ones next to each other.
    """
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place")),
        ),
    ).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>"))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    repeated = F.transform(
        F.filter("_sorted", lambda w, i: same(w, F.get("_sorted", i - 1)) | same(w, F.get("_sorted", i + 1))), lambda w: w["place"]
    )
    covered = F.transform("_repeated", lambda p, i: F.coalesce(F.least(F.get("_repeated", i + 1) - p, F.lit(3)), F.lit(3)))
    return (
        docs.withColumn("_sorted", F.sort_array(windows))
        .withColumn("_repeated", F.sort_array(repeated))
        .withColumn(out, F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, b: a + b))
        .drop("_sorted", "_repeated")
    )


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``measures`` with the counts and ratios of each text.

    Null, empty and blank texts have no words; all their counts and ratios
    are 0.  ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col("_doc")[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    rows = _repeated_words(rows.withColumn("_words", _words(text)), "_words", "n_repeat_words")
    rows = rows.select(
        "_doc",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("_upper"),
        lines.alias("_lines"),
        "n_repeat_words",
    )
    rows = rows.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))

    def share(part: str, whole: Column) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), whole), F.lit(0.0))

    ratios = {
        "symbols_per_word": share("n_symbols", F.col("n_words")),
        "upper_share": share("_upper", F.col("word_chars")),
        "dup_line_share": share("n_dup_lines", F.size("_lines")),
        "repeat_share": share("n_repeat_words", F.col("n_words")),
        "word_length": share("word_chars", F.col("n_words")),
    }
    lines = F.size("_lines").cast("bigint").alias("n_lines")
    measures = F.struct(*COUNTS, lines, *[c.alias(n) for n, c in ratios.items()])
    return rows.select("_doc.*", measures.alias("measures"))


def limits(rows: DataFrame, groups: list[str], high: float, spread: float, prior_rows: int) -> DataFrame:
    """Upper limits of the ratios for each combination of ``groups``.

    A limit lies ``spread`` times as far above the ``high`` quantile as that
    lies above the median.  Every group's limit is averaged with that of its
    first column's value, which counts like ``prior_rows`` texts, and that one
    in the same way with the limit of all texts.  The wider sketches are
    merged from the groups' own.
    """
    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    sketches = [F.kll_sketch_agg_double(F.col(f"measures.{r}")).alias(r) for r in RATIOS]
    own = materialize(rows.sparkSession, rows.groupBy(*keys).agg(F.count("*").alias("n"), *sketches), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATIOS]]

    def limit(ratio: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (0.5, high))
        return upper + spread * (upper - middle)

    def averaged(narrow: str, wide: dict[str, Column]) -> Column:
        n = F.col(f"{narrow}.n")
        return F.struct(*[((n * F.col(f"{narrow}.{r}") + prior_rows * wide[r]) / (n + prior_rows)).alias(r) for r in RATIOS])

    found = F.struct("n", *[limit(r).alias(r) for r in RATIOS])
    whole = own.agg(*merged).where("n > 0").select(found.alias("whole")).first()
    whole = {r: F.lit(whole["whole"][r] if whole else None).cast("double") for r in RATIOS}
    wide = own.groupBy(F.col("_g0").alias("_wide")).agg(*merged).select("_wide", found.alias("wide"))
    wide = materialize(rows.sparkSession, wide.select("_wide", averaged("wide", whole).alias("wide")), "limits")
    own = own.select(*[f"_g{i}" for i in range(len(groups))], found.alias("own"))
    joined = own.join(wide, own["_g0"].eqNullSafe(wide["_wide"]))
    return joined.select(*[f"_g{i}" for i in range(len(groups))], averaged("own", {r: F.col(f"wide.{r}") for r in RATIOS}).alias("_most"))


def judged(
    rows: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    high: float = 0.95,
    spread: float = 2.0,
    prior_rows: int = 20,
    deviations: float = 2.0,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the result of :func:`measured`.

    ``base_failed``: fewer than 50 words, or more than half of the words
    repeat in three-word windows.  ``kept``: not failed, and no ratio above
    the limit of its language and source.  A ratio counts as above only if it
    still is after ``deviations`` times its standard error are taken off, so
    that one symbol or repeated line in a short text decides nothing.  Null
    languages and sources form groups of their own.  ``rows`` is read twice,
    so pass a written table.
    """
    # Written, so that Spark knows how small the limits are and doesn't shuffle the texts to join them.
    found = materialize(rows.sparkSession, limits(rows, [lang_col, source_col], high, spread, prior_rows), "limits")
    records = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_doc"))
    group = F.col("_doc")[lang_col].eqNullSafe(F.col("_g0")) & F.col("_doc")[source_col].eqNullSafe(F.col("_g1"))
    m = F.col("_doc")["measures"]
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    within = F.lit(True)
    for ratio, count in RATIOS.items():
        error = F.coalesce(F.sqrt(F.try_divide(m[ratio], m[count])), F.lit(0.0))
        within = within & (m[ratio] - deviations * error <= F.col("_most")[ratio])
    return records.join(found, group, "left").select("_doc.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document's text and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = measured(docs).select("doc_id", "lang", "source", "measures")
    verdicts = judged(materialize(spark, rows, "quality"))
    return verdicts.select("doc_id", *[f"measures.{c}" for c in COUNTS], "base_failed", "kept")

"""The column functions as SQL functions, for teams that query in SQL.

``CREATE TEMPORARY FUNCTION ... RETURN expr`` defines a SQL function whose
body Spark inlines into the calling query, so it is optimized and compiled
like any built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from relata.functions.dates import DAYPART_LABELS
from relata.functions.numbers import FIBONACCI_MAX_N, fibonacci_table


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``daypart(ts)``, ``completed_years(birth, as_of)`` and ``fibonacci(n)``.

    Returns the names registered for this session.
    """
    night, morning, afternoon, evening = (_text(v) for v in DAYPART_LABELS)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION daypart(ts TIMESTAMP_NTZ) RETURNS STRING RETURN "
        f"CASE WHEN hour(ts) < 6 THEN {night} WHEN hour(ts) < 12 THEN {morning} "
        f"WHEN hour(ts) < 18 THEN {afternoon} WHEN ts IS NOT NULL THEN {evening} END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION completed_years(birth DATE, as_of DATE) RETURNS INT RETURN "
        "year(as_of) - year(birth) - CASE WHEN month(as_of) < month(birth) OR "
        "(month(as_of) = month(birth) AND day(as_of) < day(birth)) THEN 1 ELSE 0 END"
    )
    table = ", ".join(f"{v}L" for v in fibonacci_table(FIBONACCI_MAX_N))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fibonacci(n BIGINT) RETURNS BIGINT RETURN "
        f"CASE WHEN n IS NULL OR n <= 0 THEN 0L WHEN n > {FIBONACCI_MAX_N} "
        "THEN CAST(raise_error(concat('fibonacci overflows bigint for n = ', CAST(n AS STRING))) AS BIGINT) "
        f"ELSE element_at(array({table}), CAST(n + 1 AS INT)) END"
    )
    return ["daypart", "completed_years", "fibonacci"]

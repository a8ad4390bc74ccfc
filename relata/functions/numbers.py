"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# fib(92) is the largest Fibonacci number that fits a signed 64-bit integer.
FIBONACCI_MAX_N = 92


def fibonacci_table(max_n: int) -> list[int]:
    values = [0, 1]
    while len(values) <= max_n:
        values.append(values[-1] + values[-2])
    return values


def fibonacci(n: Column) -> Column:
    """fib(n) with fib(1) = fib(2) = 1; NULL or n <= 0 gives 0.

    n above 92 overflows a bigint and raises an error.  The values are a
    93-element literal array built from the recurrence, so the lookup stays a
    JVM expression.
    """
    table = F.array(*[F.lit(v).cast("bigint") for v in fibonacci_table(FIBONACCI_MAX_N)])
    n_long = n.cast("bigint")
    return (
        F.when(n_long.isNull() | (n_long <= 0), F.lit(0).cast("bigint"))
        .when(
            n_long > FIBONACCI_MAX_N,
            F.raise_error(F.concat(F.lit("fibonacci overflows bigint for n = "), n_long.cast("string"))).cast(
                "bigint"
            ),
        )
        .otherwise(F.element_at(table, (n_long + 1).cast("int")))
    )


def natural_log(x: Column) -> Column:
    """ln(x) as a double; NULL for NULL, zero or negative x."""
    d = x.cast("double")
    return F.when(d > 0, F.ln(d))

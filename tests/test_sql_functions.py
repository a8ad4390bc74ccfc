from pyspark.sql import functions as F

from relata.functions import dates
from relata.functions.numbers import fibonacci
from relata.functions.sql import register_functions


def test_sql_functions_agree_with_column_functions(spark, small_dir):
    register_functions(spark)
    spark.read.parquet(f"{small_dir}/messages.parquet").createOrReplaceTempView("messages_sql")
    spark.read.parquet(f"{small_dir}/moves.parquet").createOrReplaceTempView("moves_sql")
    spark.read.parquet(f"{small_dir}/profiles.parquet").createOrReplaceTempView("profiles_sql")
    by_sql = spark.sql("SELECT id, daypart(created_at) AS d FROM messages_sql")
    by_col = spark.table("messages_sql").select("id", dates.daypart(F.col("created_at")).alias("d"))
    assert by_sql.exceptAll(by_col).count() == 0 and by_col.exceptAll(by_sql).count() == 0
    fib_sql = spark.sql("SELECT id, fibonacci(number_move) AS f FROM moves_sql")
    fib_col = spark.table("moves_sql").select("id", fibonacci(F.col("number_move")).alias("f"))
    assert fib_sql.exceptAll(fib_col).count() == 0
    age_sql = spark.sql("SELECT user_id, completed_years(birthday, DATE '2025-01-01') AS a FROM profiles_sql")
    age_col = spark.table("profiles_sql").select(
        "user_id", dates.completed_years(F.col("birthday"), dates.day("2025-01-01")).alias("a"))
    assert age_sql.exceptAll(age_col).count() == 0
    assert spark.sql("SELECT fibonacci(10) AS f").first()["f"] == 55

from pyspark.sql import functions as F

from tickvault.sources.tables import load


def test_filters_and_columns_reach_the_scan(spark, sf001):
    picked = load(spark, sf001, "frames").where(F.col("arrival") < 10).select("arrival")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival), LessThan(arrival,10)]" in plan
    assert "ReadSchema: struct<arrival:bigint>" in plan
    assert "Exchange" not in plan

"""Joins with missing keys and ranks without a single sorting task."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.operators.joins import left_join_known, with_rank


def test_rows_without_key_are_kept_and_spread(spark):
    left = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 10).alias("k"))
    right = spark.createDataFrame([(0, "a"), (4, "b"), (4, "c"), (None, "never")], "k long, v string")
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = left_join_known(left, right, "k")
        assert sorted(map(str, found.collect())) == sorted(map(str, left.join(right, "k", "left").collect()))
        sizes = [r["count"] for r in found.where("k is null").groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert sum(sizes) == 2000 and max(sizes) < 2 * 2000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
        spark.conf.set("spark.sql.adaptive.enabled", True)


def test_equal_values_share_a_rank(spark):
    values = [0.5] * 400 + [i / 1000 for i in range(300)] + [0.9, 0.9, 1.0, None]
    found = with_rank(spark.createDataFrame([(v,) for v in values], "score double"), "score", "place").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((v, None if v is None else 1 + sum(w is not None and w > v for w in values)) for v in values), key=str
    )

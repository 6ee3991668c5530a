"""Left joins where many rows have no key, and ranks over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources import io

#: Shuffle keys that rows without a key are spread over.
SPREAD = 1 << 12


def left_join_known(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """``left.join(right, on, "left")`` in which rows of ``left`` without a key don't meet in one task.

    A null key matches nothing, but Spark sends all of them to the same
    partition. Here a second key, which is 0 for all rows with a key, spreads them.
    """
    spread = F.when(F.col(on).isNull(), 1 + F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD))).otherwise(0)
    # pmod(..., 1) is always 0, but no constant to the optimizer, which would drop a constant from the join's keys.
    right = right.withColumn("_spread", F.pmod(F.hash(on), F.lit(1)).cast("long"))
    columns = [on, *(c for c in left.columns if c != on), *(c for c in right.columns if c not in (on, "_spread"))]
    return left.withColumn("_spread", spread).join(right, [on, "_spread"], "left").select(*columns)


def with_rank(df: DataFrame, by: str, name: str) -> DataFrame:
    """``df`` with one plus the number of rows that have a higher ``by``; equal values share a rank.

    Values are counted first and dealt by ranges. Each range then adds up its own
    counts after those of the ranges above, of which the driver sees one number each,
    so no task sorts or holds all values.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("_n"))
    counts = counts.repartitionByRange(ranges, F.desc(by)).withColumn("_range", F.spark_partition_id())
    # Stored, since another run may cut the ranges elsewhere.
    counts = spark.read.parquet(io.write_table(counts, io.output_root(spark, "value_counts")))
    above, offsets = 0, {}
    for row in sorted(counts.groupBy("_range").agg(F.sum("_n").alias("n")).collect()):
        offsets[row["_range"]], above = above, above + row["n"]
    offsets = spark.createDataFrame(list(offsets.items()), "_range int, _above long")
    higher = F.sum("_n").over(Window.partitionBy("_range").orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.join(offsets, "_range").select(by, (1 + F.col("_above") + F.coalesce(higher, F.lit(0))).alias(name))
    return left_join_known(df, ranks, by).select(*df.columns, name)

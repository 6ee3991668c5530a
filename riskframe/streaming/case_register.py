"""A register of cases that a stream keeps current.

Rows may come late, twice and in any order. The register is kept as landings:
for each case and landing time, the smallest status. Merging landings gives the same
table however rows are dealt to batches, and merging a batch twice changes nothing,
so a retried batch needs no bookkeeping beyond the stream's checkpoint.

Cases are dealt to buckets. A batch rewrites the buckets that it has rows for, into
a new version; a small table of that version says where each bucket lies, and
readers move on when all is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions import standardize as S
from riskframe.sources import versions

BUCKETS = 64
LANDINGS = "case_no string, ingested_at timestamp_ntz, status string"


def _bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    version = versions.current_version(spark, root)
    return {r["bucket"]: r["folder"] for r in spark.read.parquet(f"{version}/buckets").collect()} if version else {}


def _landings(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(LANDINGS).parquet(*folders) if folders else spark.createDataFrame([], LANDINGS)


def merge_rows(spark: SparkSession, root: str, rows: DataFrame, *, buckets: int = BUCKETS) -> None:
    """Bring the register in ``root`` up to date with landed violation rows."""
    landed = rows.select("case_no", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"), S.std_status(F.col("status")).alias("status"))
    folders = _bucket_folders(spark, root)
    with versions.new_version(spark, root) as version:
        bucket = F.pmod(F.xxhash64("case_no"), F.lit(buckets)).cast("int")
        smallest = lambda df: df.groupBy("case_no", "ingested_at").agg(F.min("status").alias("status"))
        new = f"{version}/new_rows"
        smallest(landed).withColumn("bucket", bucket).write.parquet(new)
        new = spark.read.parquet(new)
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        old = _landings(spark, [folders[b] for b in touched if b in folders])
        merged = smallest(new.drop("bucket").unionByName(old)).withColumn("bucket", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{version}/landings")
        folders |= {b: f"{version}/landings/bucket={b}" for b in touched}
        spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{version}/buckets")


def read_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per case: latest status, whether open, first and last landing, and number of landing times."""
    landings = _landings(spark, list(_bucket_folders(spark, root).values()))
    latest = F.struct(F.col("ingested_at"), F.col("status"))
    register = landings.groupBy("case_no").agg(
        # A null landing time is the earliest of all.
        F.max_by("status", latest).alias("status"),
        F.min("ingested_at").alias("first_landed_at"),
        F.max("ingested_at").alias("last_landed_at"),
        F.count("ingested_at").alias("landings"),
    )
    is_open = F.col("status").isin(list(S.OPEN_STATUSES)).cast("int")
    times = [F.col(c).cast("timestamp").alias(c) for c in ("first_landed_at", "last_landed_at")]
    return register.select("case_no", "status", is_open.alias("is_open_violation"), *times, "landings")


def start_register_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, *, checkpoint_dir: str, root: str
) -> StreamingQuery:
    """Merge all files landed so far into the register in ``root``, then stop.

    Run again with the same ``checkpoint_dir`` to go on with new files.
    """
    rows = spark.readStream.schema(schema).parquet(landing_dir)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, _: merge_rows(spark, root, batch)).start()

"""Data-quality jobs: snapshot reconciliation and event-time resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.operators.dedupe import dedupe_keep_first
from riskframe.sources import io
from riskframe.sources.tables import ORDER_COL, first_present

EVENT_TIME_CANDIDATES = ("violdttm", "violation_date", "status_dttm", "date")


def reconcile_snapshot(
    spark: SparkSession,
    landed: DataFrame,
    inventory: DataFrame,
    *,
    landed_id: str,
    expected_id: str,
    name: str,
    out_dir: str | None = None,
    order_col: str = ORDER_COL,
) -> tuple[DataFrame, str | None]:
    """Compare landed rows with the source's id inventory; publish only when complete.

    Counts expected ids (distinct inventory ids), landed rows, distinct
    landed ids, expected ids with no landed row and duplicate landed rows.
    When nothing is missing, writes the first landed row per id to a fresh
    folder and returns its path; otherwise writes nothing and returns None.
    """
    ids = landed.select(F.col(landed_id).alias("_id"))
    expected = inventory.select(F.col(expected_id).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    landed_stats = ids.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("distinct")).first()
    expected_n = expected.count()
    missing = expected.join(ids.filter(F.col("_id").isNotNull()), "_id", "left_anti").count()
    published = missing == 0
    path = None
    if published:
        first = dedupe_keep_first(landed, [landed_id], order_col=order_col).drop(order_col)
        path = f"{out_dir.rstrip('/')}/{name}" if out_dir else io.output_root(spark, name)
        io.write_table(first, path)
    summary = spark.range(1).select(
        F.lit(expected_n).cast("bigint").alias("expected_ids"),
        F.lit(landed_stats["rows"]).cast("bigint").alias("landed_rows"),
        F.lit(landed_stats["distinct"]).cast("bigint").alias("distinct_landed_ids"),
        F.lit(missing).cast("bigint").alias("missing_ids"),
        F.lit(landed_stats["rows"] - landed_stats["distinct"]).cast("bigint").alias("duplicate_rows"),
        F.lit(published).alias("published"),
    )
    return summary, path


def resolve_event_time(
    df: DataFrame,
    candidates: Sequence[str] = EVENT_TIME_CANDIDATES,
    *,
    column: str | None = None,
) -> DataFrame:
    """Add ``event_time`` from the first candidate with any parseable value, plus calendar parts.

    One aggregate probes all candidates at once; pass ``column`` to skip it.
    """
    present = [c for c in candidates if c in df.columns]
    parsed = {c: S.parse_timestamp(F.col(c), df.schema[c].dataType) for c in present}
    chosen = column
    if chosen is None and present:
        probe = df.agg(*[F.count(parsed[c]).alias(c) for c in present]).first()
        chosen = next((c for c in present if probe[c]), None)
    if chosen is None:
        ev = F.lit(None).cast("timestamp_ntz")
    else:
        ev = parsed.get(chosen, S.parse_timestamp(F.col(chosen), df.schema[chosen].dataType))
    out = df.withColumn("event_time", ev)
    return out.withColumns({
        "year": F.year("event_time").cast("int"),
        "month": F.month("event_time").cast("int"),
        "quarter": F.quarter("event_time").cast("int"),
    })


def dated_by_event_time(violations: DataFrame, *, date_col: str = "violdttm") -> DataFrame:
    """``violations`` whose ``date_col`` is the first candidate column that holds any date.

    Tables that are dated by another column then go through all that reads
    ``date_col``. The search stops at the first date that it finds.
    """
    for name in EVENT_TIME_CANDIDATES:
        if found := first_present(violations, (name,)):
            parsed = S.parse_timestamp(F.col(found), violations.schema[found].dataType)
            if not violations.where(parsed.isNotNull()).isEmpty():
                return violations if found.lower() == date_col else violations.withColumn(first_present(violations, (date_col,)) or date_col, parsed)
    return violations

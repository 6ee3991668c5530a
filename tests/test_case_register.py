"""The case register is the same whatever the order and portions of its rows."""

from __future__ import annotations

import datetime as dt
import random

from riskframe.streaming import case_register

SCHEMA = "case_no string, status string, ingested_at timestamp_ntz"


def day(n):
    return dt.datetime(2025, 3, n)


#: Made-up landings: a copy, a tie between two statuses, a late row, and a missing status.
ROWS = [
    ("a", " Open ", day(1)), ("a", " Open ", day(1)), ("a", "CLOSED", day(9)), ("b", "Pending", day(4)), ("b", "Active", day(4)),
    ("c", None, day(2)), ("c", "Open", day(1)), ("d", "Hold", day(5)),
]
REGISTER = {
    ("a", "closed", 0, day(1), day(9), 2), ("b", "active", 1, day(4), day(4), 1),
    ("c", "unknown", 0, day(1), day(2), 2), ("d", "hold", 0, day(5), day(5), 1),
}


def test_any_order_and_portions_give_one_register(spark, tmp_path):
    rng = random.Random(2)
    for size in (3, 8):
        rows, root = rng.sample(ROWS, len(ROWS)), str(tmp_path / f"by{size}")
        for at in range(0, len(rows), size):
            case_register.merge_rows(spark, root, spark.createDataFrame(rows[at : at + size], SCHEMA), buckets=3)
        # A batch that comes again after a failure.
        case_register.merge_rows(spark, root, spark.createDataFrame(rows[:3], SCHEMA), buckets=3)
        assert {tuple(r) for r in case_register.read_register(spark, root).collect()} == REGISTER


def test_stream_goes_on_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    for rows in (ROWS[3:], ROWS[:3]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        query = case_register.start_register_stream(
            spark, str(landing), spark.read.parquet(str(landing)).schema, checkpoint_dir=str(tmp_path / "at"), root=str(tmp_path / "register")
        )
        query.awaitTermination()
    assert {tuple(r) for r in case_register.read_register(spark, str(tmp_path / "register")).collect()} == REGISTER

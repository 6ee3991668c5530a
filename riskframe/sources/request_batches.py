"""Service-request batches: one CSV file each, whose columns differ from year to year."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.dedupe import dedupe_nullable_ids, union_batches
from riskframe.sources.io import read_csv_table
from riskframe.sources.tables import ORDER_COL
from riskframe.sources.versions import list_names

#: Columns of the combined snapshot; those not named here are text.
COLUMNS = (
    "case_enquiry_id", "case_id", "open_dt", "open_date", "closed_dt", "close_date", "case_status", "case_title", "reason",
    "type", "service_name", "assigned_department", "location", "location_street_name", "location_zipcode", "full_address",
    "zip_code", "neighborhood", "latitude", "longitude", "source", "source_resource_name",
)
TYPES = {"case_enquiry_id": "bigint", "latitude": "double", "longitude": "double"}


def is_recent(batch: str, this_year: int, years_back: int) -> bool:
    """Whether a batch is the new system's or names one of the recent years."""
    years = range(this_year - years_back, this_year + 1)
    return "NEW SYSTEM" in batch.upper() or any(str(year) in batch for year in years)


def combine_request_batches(
    spark: SparkSession, folder: str, *, this_year: int = 2025, years_back: int = 1
) -> DataFrame | None:
    """Recent batches stacked by column name, with the first row of each id; None if no batch is recent.

    ``folder`` holds one CSV file or folder for each batch, named after it (percent-encoded, with
    ``.csv``). Text may hold line breaks, so Spark reads each file in one task; its rows then
    have an order. The first row is that of the first batch by name, then by place in the file.
    """
    files = {unquote(name.removesuffix(".csv")): f"{folder}/{name}" for name in list_names(spark, folder) if name.endswith(".csv")}
    names = [name for name in sorted(files) if is_recent(name, this_year, years_back)]
    if not names:
        return None
    batches = [read_csv_table(spark, files[name], null_tokens=("",), multi_line=True) for name in names]
    rows = union_batches(batches, label_col="source_resource_name", labels=names)
    rows = rows.withColumn(ORDER_COL, F.struct("source_resource_name", ORDER_COL))
    given = lambda c: F.col(c) if c in rows.columns else F.lit(None)
    rows = rows.select(*[given(c).cast(TYPES.get(c, "string")).alias(c) for c in COLUMNS], ORDER_COL)
    return dedupe_nullable_ids(rows, ("case_enquiry_id", "case_id")).drop(ORDER_COL)

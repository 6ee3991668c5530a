"""Ordered de-duplication.

All variants keep "the first row per key" in the table's row order with
``row_number() = 1`` over the key, ordered by row order. Spark plans this as
a partial ``WindowGroupLimit`` on each map task followed by a final one after
the shuffle, so a key that holds a third of all rows still ships at most one
row per map task through the shuffle. NULL ids that must all be kept are
partitioned by their own row position, so they pass through the shuffle
spread out rather than as one hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.tables import ORDER_COL


def _first_by_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    # row_number() = 1 is planned as a partial WindowGroupLimit before the
    # shuffle (one row per key per map task) and a final one after it.
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_keep_first(
    df: DataFrame,
    keys: Sequence[str] | str,
    *,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """First row per key in ``order_col`` order; NULL keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _first_by_key(df, keys, F.col(order_col))


def dedupe_nullable_ids(
    df: DataFrame,
    id_columns: Sequence[str],
    *,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """Per id column in turn: first row per non-null id, plus every NULL-id row.

    Each pass orders rows whose earlier ids were non-null ahead of the rest,
    then by row order. A NULL id is partitioned by the row's own landed
    position instead, so every NULL-id row is a group of one (kept) and
    those rows spread over the shuffle like any other key rather than
    forming one hot partition. Each pass is one window over the previous
    pass's rows, so the table is scanned once however many ids are checked.
    """
    out = df
    earlier: list[str] = []
    for col in id_columns:
        if col not in out.columns:
            continue
        order = F.struct(
            *[F.col(e).isNull().alias(f"_n{i}") for i, e in enumerate(earlier)],
            F.col(order_col).alias("_o"),
        )
        own_position = F.concat(F.lit("\u0000"), F.to_json(F.struct(F.col(order_col))))
        group = F.coalesce(F.col(col).cast("string"), own_position)
        w = Window.partitionBy(group).orderBy(order)
        out = out.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
        earlier.append(col)
    return out


def choose_best_key(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """First candidate column holding any non-empty value (one-row probe)."""
    present = [c for c in candidates if c in df.columns]
    if not present:
        return None
    probe = df.agg(
        *[F.count_if(F.col(c).isNotNull() & (F.col(c).cast("string") != "")).alias(c) for c in present]
    ).first()
    for c in present:
        if probe[c]:
            return c
    return None


def dedupe_best_key(
    df: DataFrame,
    candidates: Sequence[str],
    *,
    key: str | None = None,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """Drop rows blank in the best key, then keep the first row per key.

    The key is ``key`` when given, else the first candidate that has any
    non-empty value. Without a usable key the table is returned as is.
    """
    chosen = key or choose_best_key(df, candidates)
    if chosen is None:
        return df
    usable = df.filter(F.col(chosen).isNotNull() & (F.col(chosen).cast("string") != ""))
    return dedupe_keep_first(usable, [chosen], order_col=order_col)


def distinct_rows(df: DataFrame, *, order_col: str | None = ORDER_COL) -> DataFrame:
    """Whole-row distinct (NULL equals NULL), keeping the earliest row order.

    Raises when the result is empty, which means the export held no rows.
    The distinct rows are empty exactly when the input is, so the check
    reads one input row instead of running the de-duplication twice.
    """
    value_cols = [c for c in df.columns if c != order_col]
    if df.isEmpty():
        raise ValueError("distinct export is empty")
    if order_col and order_col in df.columns:
        return df.groupBy(*value_cols).agg(F.min(order_col).alias(order_col))
    return df.distinct()


def union_batches(batches: Sequence[DataFrame], *, label_col: str | None = None, labels: Sequence[str] | None = None) -> DataFrame:
    """Stack batches whose columns differ; missing columns become NULL."""
    out = None
    for i, b in enumerate(batches):
        if label_col and labels is not None:
            b = b.withColumn(label_col, F.lit(labels[i]))
        out = b if out is None else out.unionByName(b, allowMissingColumns=True)
    if out is None:
        raise ValueError("no batches to stack")
    return out


def select_request_batches(
    df: DataFrame,
    *,
    this_year: int = 2025,
    years_back: int = 1,
    batch_col: str = "source_resource_name",
    new_system_label: str = "NEW SYSTEM",
) -> DataFrame:
    """Keep rows of the new-system batch or of batches naming a recent year.

    A batch is recent when the four-digit year in its name lies in
    ``[this_year - years_back, this_year]``. Rows are otherwise unchanged.
    """
    b = F.col(batch_col)
    year = F.regexp_extract(b, r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    yr = F.when(year != "", year.cast("int"))
    keep = (F.trim(b) == new_system_label) | yr.between(this_year - years_back, this_year)
    return df.filter(F.coalesce(keep, F.lit(False)))

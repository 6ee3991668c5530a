"""Property keys, per-property features and context-source rollups.

A property is identified by a derived string key. Features are computed in a
single ``groupBy(property_key).agg`` so Spark plans one partial aggregate per
map task and one final aggregate per key: a property holding a large share of
all rows costs one pre-aggregated row per map task in the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.operators.dedupe import dedupe_keep_first
from riskframe.sources.tables import ORDER_COL, conform_columns

KEY_SOURCES = ("address_zip", "address_only", "case_no", "row_index")


def supplement_violations(
    clean: DataFrame,
    raw: DataFrame | None = None,
    *,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """Attach ``violation_st``, ``violation_zip`` and ``status_dttm`` per case.

    ``violation_st`` is the assembled, standardised street address of the
    case's first raw row (missing-value tokens such as ``N/A`` count as
    missing; NULL when no part remains); ``violation_zip`` the standardised
    ZIP (NULL without digits). When ``clean`` still carries the raw address
    parts (the cleaner keeps them by default) no join is needed; otherwise
    the first raw row per case is joined on ``case_no``.
    """
    clean = conform_columns(clean)
    parts = ("violation_stno", "violation_street", "violation_suffix", "violation_zip", "status_dttm")
    source = clean
    if raw is not None and not all(p in clean.columns for p in parts[:4]):
        raw = conform_columns(raw)
        keep = [c for c in parts if c in raw.columns]
        first = dedupe_keep_first(raw.select("case_no", *keep, order_col), ["case_no"], order_col=order_col)
        first = first.select("case_no", *[F.col(c).alias(f"_raw_{c}") for c in keep])
        source = clean.join(first, "case_no", "left")
        for c in keep:
            base = F.col(c) if c in clean.columns else F.lit(None)
            blank = base.isNull() | (S.strip_ws(base.cast("string")) == "")
            source = source.withColumn(c, F.when(blank, F.col(f"_raw_{c}")).otherwise(base)).drop(f"_raw_{c}")

    def col(name: str) -> Column:
        return F.col(name) if name in source.columns else F.lit(None).cast("string")

    # Staged columns: each intermediate is computed once and referenced by name,
    # so the standardisation chain is not copied into every consumer.
    out = source.withColumns({
        "_addr": S.assemble_address([col("violation_stno"), col("violation_street"), col("violation_suffix")]),
        "_zip": S.null_if_missing(col("violation_zip")),
    })
    out = out.withColumns({"_st": S.std_address(F.col("_addr")), "_zd": S.std_zip(F.col("_zip"))})
    out = out.withColumns({
        "violation_st": F.when(F.col("_addr").isNotNull() & (F.col("_st") != ""), F.col("_st")),
        "violation_zip": F.nullif(F.col("_zd"), F.lit("")),
    }).drop("_addr", "_zip", "_st", "_zd")
    if "status_dttm" in source.columns:
        out = out.withColumn("status_dttm", S.parse_timestamp("status_dttm", source.schema["status_dttm"].dataType))
    return out


def assign_property_keys(df: DataFrame, *, order_col: str = ORDER_COL) -> DataFrame:
    """Add ``property_key`` and ``property_key_source`` to supplemented violations.

    First that applies: ``address|zip``, address alone, the case number
    lower-cased with non-alphanumerics removed, else ``row_<position>_<file>``
    with a hash of the file, so that no two rows share it. A ZIP alone is
    never a key.
    """
    st = F.coalesce(F.col("violation_st"), F.lit(""))
    zip_std = F.coalesce(F.col("violation_zip"), F.lit(""))
    case = (
        F.regexp_replace(F.lower(F.col("case_no").cast("string")), "[^a-z0-9]", "")
        if "case_no" in df.columns else F.lit("")
    )
    case = F.coalesce(case, F.lit(""))
    if order_col in df.columns:
        position = (F.col(f"{order_col}.row").cast("string"), F.lower(F.hex(F.xxhash64(f"{order_col}.file"))))
    else:
        position = (F.uuid(),)
    row_key = F.concat_ws("_", F.lit("row"), *position)
    key = (
        F.when((st != "") & (zip_std != ""), F.concat_ws("|", st, zip_std))
        .when(st != "", st)
        .when(case != "", case)
        .otherwise(row_key)
    )
    source = (
        F.when((st != "") & (zip_std != ""), F.lit("address_zip"))
        .when(st != "", F.lit("address_only"))
        .when(case != "", F.lit("case_no"))
        .otherwise(F.lit("row_index"))
    )
    return df.withColumns({"property_key": key, "property_key_source": source})


def max_timestamp(df: DataFrame, col: str) -> dt.datetime | None:
    """Latest value of ``col`` (a one-row probe)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def _ts_lit(value: dt.datetime | None) -> Column:
    return F.lit(value).cast("timestamp_ntz") if value is not None else F.lit(None).cast("timestamp_ntz")


def property_features(
    events: DataFrame,
    *,
    date_col: str | None = "violdttm",
    reference_date: dt.datetime | None = None,
    recent_days: int = 365,
) -> DataFrame:
    """One row per property with counts, dominant values, span, rate and recency.

    ``events`` are keyed violations (``assign_property_keys``). Date columns
    exist only when ``date_col`` is given; ``reference_date`` defaults to the
    latest date over all rows.
    """
    status = F.lower(S.strip_ws(F.col("status"))) if "status" in events.columns else None
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_violations")]
    if status is not None:
        aggs += [
            F.count_if(status.isin(list(S.OPEN_STATUSES))).alias("open_violations"),
            F.count_if(status.isin(list(S.CLOSED_STATUSES))).alias("closed_violations"),
        ]
    else:
        aggs += [F.lit(0).cast("bigint").alias("open_violations"), F.lit(0).cast("bigint").alias("closed_violations")]
    type_col = next((c for c in ("violationtype", "violationtype_descr", "description") if c in events.columns), None)
    # Key source, street and ZIP take few values per property, so a per-key mode buffer stays small.
    for out_name, src in (("property_key_source", "property_key_source"),
                          ("violation_st", "violation_st"), ("violation_zip", "violation_zip")):
        if src and src in events.columns:
            v = F.col(src).cast("string")
            aggs.append(F.mode(F.when(v != "", v), True).alias(out_name))
    ref = None
    if date_col and date_col in events.columns:
        ref = reference_date if reference_date is not None else max_timestamp(events, date_col)
        ref_lit = _ts_lit(ref)
        since = F.timestamp_add("DAY", F.lit(-recent_days), ref_lit)
        aggs += [
            F.min(date_col).alias("first_violation_date"),
            F.max(date_col).alias("last_violation_date"),
            F.count_if(F.col(date_col) >= since).alias("recent_violation_count_365d"),
        ]
    out = events.groupBy("property_key").agg(*aggs)
    if type_col:
        out = out.join(type_summary(events, "property_key", type_col), "property_key", "left")
    else:
        out = out.withColumns({
            "distinct_violation_types": F.lit(0).cast("bigint"),
            "primary_violation_type": F.lit(None).cast("string"),
        })
    if date_col and date_col in events.columns:
        ref_lit = _ts_lit(ref)
        span = F.coalesce(S.floor_days_between(F.col("first_violation_date"), F.col("last_violation_date")), F.lit(0))
        out = out.withColumns({
            "active_span_days": span.cast("bigint"),
            "violations_per_year": S.round_half_even(
                F.col("total_violations") / (F.greatest(span, F.lit(1)) / F.lit(365.25)), 2
            ),
            "days_since_last_violation": F.coalesce(
                S.floor_days_between(F.col("last_violation_date"), ref_lit), F.lit(0)
            ).cast("bigint"),
            "reference_date": ref_lit,
        })
    cols = [
        "property_key", "property_key_source", "total_violations", "open_violations", "closed_violations",
        "distinct_violation_types", "primary_violation_type", "violation_st", "violation_zip",
        "first_violation_date", "last_violation_date", "active_span_days", "violations_per_year",
        "days_since_last_violation", "recent_violation_count_365d", "reference_date",
    ]
    return out.select(*[c for c in cols if c in out.columns])


PROPERTY_FEATURE_COLUMNS: tuple[str, ...] = (
    "property_key", "property_key_source", "total_violations", "open_violations", "closed_violations",
    "distinct_violation_types", "primary_violation_type", "violation_st", "violation_zip",
    "first_violation_date", "last_violation_date", "active_span_days", "violations_per_year",
    "days_since_last_violation", "recent_violation_count_365d", "reference_date",
)


def _value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows per (key, value), shuffled by both, so a busy key spreads over tasks."""
    return df.groupBy(F.col(key), F.col(value).cast("string").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))


def _most_frequent() -> Column:
    """From (value, count) rows: the most frequent non-empty value, ties to the smallest; NULL if none."""
    rank = F.struct(
        (F.col("_v").isNull() | (F.col("_v") == "")).alias("_blank"), (-F.col("_n")).alias("_m"), F.col("_v").alias("_v")
    )
    return F.when(F.max(F.col("_v").isNotNull() & (F.col("_v") != "")), F.min_by(F.col("_v"), rank))


def dominant_values(df: DataFrame, key: str, value: str, out_name: str | None = None) -> DataFrame:
    """Most frequent non-empty ``value`` per ``key``; ties to the smallest; NULL if none.

    Rows are first counted per (key, value), then each key keeps the value
    with the highest count through ``min_by``, whose partial aggregation
    ships one row per key per task. Unlike a per-key ``mode`` buffer, no
    task ever holds all distinct values of a key that carries a large share
    of the rows (free-text notes are nearly all distinct).
    """
    counts = _value_counts(df, key, value)
    return counts.groupBy(key).agg(_most_frequent().alias(out_name or value))


def type_summary(events: DataFrame, key: str, type_col: str) -> DataFrame:
    """Per key: distinct type texts (case-sensitive, NULL not counted) and the dominant non-empty type."""
    counts = _value_counts(events, key, type_col)
    return counts.groupBy(key).agg(
        F.count("_v").alias("distinct_violation_types"),
        _most_frequent().alias("primary_violation_type"),
    )


def severity_pivot(events: DataFrame, *, severity_col: str = "severity", prefix: str = "history_") -> DataFrame:
    """Per property, rows of each severity class, zero-filled."""
    sev = F.col(severity_col)
    return events.groupBy("property_key").agg(
        F.count_if(sev == S.SEVERITY_HIGH).alias(f"{prefix}high_risk_violations"),
        F.count_if(sev == S.SEVERITY_MEDIUM).alias(f"{prefix}medium_risk_violations"),
        F.count_if(sev == S.SEVERITY_LOW).alias(f"{prefix}low_risk_violations"),
        F.count_if(sev == S.SEVERITY_UNCATEGORIZED).alias(f"{prefix}uncategorized_violations"),
    )


def with_severity(df: DataFrame) -> DataFrame:
    """Add ``severity``: a given severity column passes through, else the text proxy."""
    given = next((c for c in ("severity", "severity_level", "violation_severity") if c in df.columns), None)
    if given:
        return df.withColumn("severity", F.coalesce(F.col(given).cast("string"), F.lit(S.SEVERITY_UNKNOWN)))
    text = next((c for c in ("violationtype", "violationtype_descr", "description") if c in df.columns), None)
    sev = S.classify_severity(F.col(text)) if text else F.lit(S.SEVERITY_UNCATEGORIZED)
    return df.withColumn("severity", sev)


# ------------------------------------------------------------------ context rollups

def recency_rollup(
    df: DataFrame,
    *,
    key: str,
    date_col: str,
    window_days: int,
    as_of: dt.datetime | None,
    count_name: str,
    recent_name: str,
    last_name: str,
    min_days_name: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Shared per-key recency rollup used by requests and permits.

    Rows dated on or after ``as_of - window_days`` count as recent with no
    upper bound; minimum days since an event considers only dates not after
    ``as_of`` and floors elapsed time.
    """
    asof = _ts_lit(as_of)
    d = F.col(date_col)
    days = S.floor_days_between(d, asof)
    since = F.timestamp_add("DAY", F.lit(-window_days), asof)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        *extra,
        F.count_if(d >= since).alias(recent_name),
        F.max(d).alias(last_name),
        F.min(F.when(d <= asof, days)).alias(min_days_name),
    )


def _keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows with a usable key: not NULL, and not blank when the key is text."""
    usable = F.col(key).isNotNull()
    if dict(df.dtypes)[key] == "string":
        usable = usable & (F.col(key) != "")
    return df.filter(usable)


def service_request_rollup(
    requests: DataFrame,
    *,
    key: str = "address_zip_key",
    as_of: dt.datetime | None = None,
    window_days: int = 365,
) -> DataFrame:
    """Per key: counts, housing-related count and flag, recent count, last date, min days."""
    keyed = _keyed(requests, key)
    date_col = "service_request_open_date"
    if as_of is None:
        as_of = max_timestamp(keyed, date_col)
    flag = F.col("housing_related_request_flag")
    out = recency_rollup(
        keyed, key=key, date_col=date_col, window_days=window_days, as_of=as_of,
        count_name="service_request_count", recent_name="service_requests_365d",
        last_name="last_service_request_date", min_days_name="min_days_since_service_request",
        extra=[F.sum(flag).cast("bigint").alias("housing_related_service_request_count")],
    )
    out = out.withColumn(
        "housing_related_service_request_flag", (F.col("housing_related_service_request_count") > 0).cast("int")
    )
    return out.select(
        key, "service_request_count", "housing_related_service_request_count", "housing_related_service_request_flag",
        "service_requests_365d", "last_service_request_date", "min_days_since_service_request",
    )


def permit_rollup(
    permits: DataFrame,
    *,
    key: str = "address_zip_key",
    as_of: dt.datetime | None = None,
    window_days: int = 730,
) -> DataFrame:
    """Per key: permit, major and occupancy counts and flags, recent count, last date, min days."""
    keyed = _keyed(permits, key)
    date_col = "permit_issue_date"
    if as_of is None:
        as_of = max_timestamp(keyed, date_col)
    out = recency_rollup(
        keyed, key=key, date_col=date_col, window_days=window_days, as_of=as_of,
        count_name="permit_count", recent_name="permits_730d",
        last_name="last_permit_date", min_days_name="min_days_since_permit",
        extra=[
            F.sum("major_permit_flag").cast("bigint").alias("major_permit_count"),
            F.sum("occupancy_related_permit_flag").cast("bigint").alias("occupancy_related_permit_count"),
        ],
    )
    out = out.withColumns({
        "major_permit_flag": (F.col("major_permit_count") > 0).cast("int"),
        "occupancy_related_permit_flag": (F.col("occupancy_related_permit_count") > 0).cast("int"),
    })
    return out.select(
        key, "permit_count", "major_permit_count", "major_permit_flag", "occupancy_related_permit_count",
        "occupancy_related_permit_flag", "permits_730d", "last_permit_date", "min_days_since_permit",
    )


COMPLAINT_NAME_TOKENS = ("complaint", "violation", "inspection", "issue")


def rental_history_rollup(rental: DataFrame, *, key: str = "address_zip_key") -> DataFrame:
    """Per key: record count, history flag, and a complaint indicator.

    The indicator is 1 when any row has a non-NULL value in a column whose
    name contains complaint, violation, inspection or issue.
    """
    keyed = _keyed(rental, key)
    cols = [c for c in keyed.columns if c != key and any(t in c for t in COMPLAINT_NAME_TOKENS)]
    signal = F.greatest(*[F.col(c).isNotNull().cast("int") for c in cols]) if len(cols) > 1 else (
        F.col(cols[0]).isNotNull().cast("int") if cols else F.lit(0)
    )
    return keyed.groupBy(key).agg(
        F.count(F.lit(1)).alias("rentsmart_record_count"),
        F.lit(1).alias("rentsmart_history_flag"),
        F.max(signal).cast("int").alias("rentsmart_complaint_indicator"),
    )

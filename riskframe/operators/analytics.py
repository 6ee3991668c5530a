"""Summary tables: distributions, calendar counts, trends, area rates, top-k reports.

All of these aggregate first and only then order or window, so windows and
sorts run over small aggregated series rather than over raw events. Top-k
reports use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
``TakeOrderedAndProject``; ties are broken by the key so results are stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import standardize as S

# ------------------------------------------------------------------ distributions


def status_distribution(clean: DataFrame, *, status_col: str = "status") -> DataFrame:
    """Count and percent of rows per normalised status (NULL as ``unknown``)."""
    counts = clean.groupBy(S.std_status(F.col(status_col)).alias("status")).agg(
        F.count(F.lit(1)).alias("violation_count")
    )
    w = Window.partitionBy()
    return counts.withColumn(
        "pct", F.col("violation_count") * F.lit(100.0) / F.sum("violation_count").over(w)
    )


def yearly_counts(clean: DataFrame, *, date_col: str = "violdttm") -> DataFrame:
    """Rows per calendar year of ``date_col``; undated rows dropped; ascending."""
    return (
        clean.filter(F.col(date_col).isNotNull())
        .groupBy(F.year(date_col).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .orderBy("year")
    )


def monthly_counts(clean: DataFrame, *, date_col: str = "violdttm") -> DataFrame:
    """Rows per month of the year (1-12), all years pooled; ascending."""
    return (
        clean.filter(F.col(date_col).isNotNull())
        .groupBy(F.month(date_col).cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .orderBy("month")
    )


def severity_distribution(labelled: DataFrame, *, severity_col: str = "severity") -> DataFrame:
    """Counts per severity label in fixed order; absent and other labels omitted."""
    order = F.array(*[F.lit(s) for s in S.SEVERITY_ORDER])
    return (
        labelled.groupBy(F.col(severity_col).alias("severity"))
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .withColumn("position", F.array_position(order, F.col("severity")).cast("int"))
        .filter(F.col("position") > 0)
        .select("severity", "position", "violation_count")
        .orderBy("position")
    )


def top_values(
    df: DataFrame,
    col: str,
    *,
    k: int = 20,
    null_label: str | None = "unknown",
    out_col: str = "violation_type",
    count_col: str = "violation_count",
) -> DataFrame:
    """The ``k`` most frequent values of ``col``, ties by value ascending.

    With ``null_label`` NULL counts under that label; without it NULL and
    blank values are left out.
    """
    v = F.col(col).cast("string")
    if null_label is None:
        base = df.filter(v.isNotNull() & (S.strip_ws(v) != "")).select(v.alias(out_col))
    else:
        base = df.select(F.coalesce(v, F.lit(null_label)).alias(out_col))
    return (
        base.groupBy(out_col).agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(count_col).desc(), F.col(out_col).asc())
        .limit(k)
    )


# ------------------------------------------------------------------ property reports

def class_rates(
    risk: DataFrame,
    *,
    class_cols: Sequence[str] = ("assessment_lu_desc", "assessment_bldg_type"),
    min_properties: int = 25,
    k: int = 15,
) -> DataFrame:
    """Per class: properties, totals and per-property rates; large classes, top ``k``."""
    cls = next((c for c in class_cols if c in risk.columns), None)
    if cls is None:
        raise ValueError("no class column to group by")
    agg = (
        risk.filter(F.col(cls).isNotNull())
        .groupBy(F.col(cls).alias("class"))
        .agg(
            F.count_distinct("property_key").alias("property_count"),
            F.sum("total_violations").cast("bigint").alias("total_violations"),
            F.sum("open_violations").cast("bigint").alias("open_violations"),
        )
        .withColumns({
            "violations_per_property": S.safe_ratio(F.col("total_violations"), F.col("property_count")),
            "open_violations_per_property": S.safe_ratio(F.col("open_violations"), F.col("property_count")),
        })
    )
    return (
        agg.filter(F.col("property_count") >= min_properties)
        .orderBy(F.col("violations_per_property").desc_nulls_last(), F.col("class").asc())
        .limit(k)
    )


def top_repeat_properties(
    risk: DataFrame,
    *,
    min_violations: int = 2,
    k: int = 20,
    columns: Sequence[str] = ("violation_st", "violation_zip", "assessment_owner_clean", "assessment_lu_desc"),
) -> DataFrame:
    """Properties with at least ``min_violations``, top ``k`` by total, ties by key."""
    cols = [c for c in columns if c in risk.columns]
    return (
        risk.filter(F.col("total_violations") >= min_violations)
        .select("property_key", "total_violations", *cols)
        .orderBy(F.col("total_violations").desc(), F.col("property_key").asc())
        .limit(k)
    )


def repeat_owner_portfolios(risk: DataFrame, *, owner_col: str = "assessment_owner_clean", min_properties: int = 2) -> DataFrame:
    """Per standardised owner: properties, totals and rate, for owners of several properties."""
    owner = S.std_owner(F.col(owner_col))
    return (
        risk.withColumn("owner", owner)
        .filter(F.col(owner_col).isNotNull() & (F.col("owner") != ""))
        .groupBy("owner")
        .agg(
            F.count_distinct("property_key").alias("property_count"),
            F.sum("total_violations").cast("bigint").alias("total_violations"),
            F.sum("open_violations").cast("bigint").alias("open_violations"),
        )
        .filter(F.col("property_count") >= min_properties)
        .withColumn("violations_per_property", S.safe_ratio(F.col("total_violations"), F.col("property_count")))
    )


def owner_coverage(risk: DataFrame, *, owner_col: str = "assessment_owner_clean") -> DataFrame:
    """Properties, those with a non-empty owner, and their percentage (1 dp)."""
    has = F.coalesce(F.col(owner_col), F.lit("")) != ""
    return risk.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(has).alias("rows_with_owner_data"),
    ).withColumn(
        "owner_data_available_pct",
        S.round_half_even(S.safe_ratio(F.col("rows_with_owner_data"), F.col("total_rows")) * 100, 1),
    ).select("total_rows", "rows_with_owner_data", "owner_data_available_pct")


def rental_coverage(linked: DataFrame) -> DataFrame:
    """Matched and total properties, match and complaint percent; no row if none matched."""
    matched = F.col("rentsmart_record_count").isNotNull()
    agg = linked.agg(
        F.count_if(matched).alias("matched_properties"),
        F.count(F.lit(1)).alias("total_properties"),
        F.count_if(F.col("rentsmart_complaint_indicator") == 1).alias("_complaints"),
    )
    return agg.filter(F.col("matched_properties") > 0).select(
        "matched_properties",
        "total_properties",
        S.round_half_even(S.safe_ratio(F.col("matched_properties"), F.col("total_properties")) * 100, 1).alias("match_pct"),
        S.round_half_even(S.safe_ratio(F.col("_complaints"), F.col("total_properties")) * 100, 1).alias("complaint_pct"),
    )


# ------------------------------------------------------------------ ZIP-level analysis

STUDENT_METRIC_CANDIDATES = ("all_students", "student_housing_metric", "total_students", "student_beds", "beds", "student_units")


def student_metric_column(students: DataFrame) -> str | None:
    """First numeric student-count column, by name preference, then by name pattern."""
    numeric = {f.name for f in students.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float", "decimal", "short")}
    for c in STUDENT_METRIC_CANDIDATES:
        if c in numeric:
            return c
    for c in students.columns:
        if c in numeric and any(t in c for t in ("student", "bed", "unit", "occup")):
            return c
    return None


def student_zip_rates(totals: DataFrame, students: DataFrame) -> DataFrame:
    """Per ZIP: totals once, student metric summed over student rows, derived rates.

    ``totals`` has one row per ZIP (``linkage.zip_violation_totals``), so each
    ZIP's violations are counted once however many student rows it has.
    """
    metric = student_metric_column(students)
    per_zip = students.select(
        S.std_zip(F.col("zip")).alias("zip"),
        (F.col(metric) if metric else F.lit(None)).cast("bigint").alias("_m"),
    ).filter(F.col("zip") != "").groupBy("zip").agg(F.sum("_m").alias("_m"))
    out = totals.join(per_zip, "zip", "left").withColumn(
        "student_metric", F.coalesce(F.col("_m"), F.lit(0)).cast("bigint")
    ).drop("_m")
    return out.withColumns({
        "violations_per_property": S.safe_ratio(F.col("total_violations"), F.col("property_count")),
        "students_per_property": S.safe_ratio(F.col("student_metric"), F.col("property_count")),
        "open_violation_share": S.safe_ratio(F.col("open_violations"), F.col("total_violations")),
        "violations_per_1000_students": S.safe_ratio(F.col("total_violations") * 1000, F.col("student_metric")),
        "matched": F.col("student_metric") > 0,
    })


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; NULL when a side is constant or < 2 pairs.

    Written with ``covar_pop`` and ``stddev_pop`` because ``corr`` raises
    under ANSI mode on a constant column.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    den = F.stddev_pop(xs) * F.stddev_pop(ys)
    r = F.try_divide(F.covar_pop(xs, ys), F.when(den > 0, den))
    return F.when(F.count(xs) >= 2, r)


def student_correlations(rates: DataFrame) -> DataFrame:
    """Over matched ZIPs: count, three Pearson r and exact median per 1,000 students."""
    m = rates.filter(F.col("matched"))
    return m.agg(
        F.count(F.lit(1)).alias("zip_count"),
        S.round_half_even(pearson(F.col("student_metric"), F.col("total_violations")), 4).alias("r_students_total"),
        S.round_half_even(pearson(F.col("student_metric"), F.col("violations_per_property")), 4).alias("r_students_rate"),
        S.round_half_even(pearson(F.col("students_per_property"), F.col("violations_per_property")), 4).alias("r_x_y"),
        S.round_half_even(F.median("violations_per_1000_students"), 4).alias("median_per_1000"),
    )


def linear_trend_fit(rates: DataFrame, *, x: str = "students_per_property", y: str = "violations_per_property") -> DataFrame:
    """Least-squares slope and intercept of y on x over matched ZIPs; NULL with < 2 distinct x."""
    m = rates.filter(F.col("matched") & F.col(x).isNotNull() & F.col(y).isNotNull())
    ok = F.count_distinct(x) >= 2
    return m.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(ok, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
    )


def outlier_scores(rates: DataFrame, *, x: str = "students_per_property", y: str = "violations_per_property", k: int = 6) -> DataFrame:
    """Sum of absolute z-scores of x and y (population deviation, 1 if zero); top ``k``.

    The means and deviations come from one global aggregate read back as a
    single row and applied as literals.
    """
    m = rates.filter(F.col("matched") & F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = m.agg(
        F.avg(x).alias("mx"), F.stddev_pop(x).alias("sx"), F.avg(y).alias("my"), F.stddev_pop(y).alias("sy"),
    ).first()

    def z(col: str, mean: float | None, sd: float | None) -> Column:
        scale = sd if sd else 1.0
        return F.abs(F.col(col) - F.lit(mean if mean is not None else 0.0)) / F.lit(scale)

    scored = m.select("zip", (z(x, stats["mx"], stats["sx"]) + z(y, stats["my"], stats["sy"])).alias("score"))
    return scored.orderBy(F.col("score").desc(), F.col("zip").asc()).limit(k)


def top_zip_intensity(rates: DataFrame, *, k: int = 15) -> DataFrame:
    """Top ``k`` ZIPs by violations per property among matched ZIPs (all if none match)."""
    flagged = rates.withColumn("_any", F.max(F.col("matched").cast("int")).over(Window.partitionBy()))
    cand = flagged.filter(F.col("matched") | (F.col("_any") == 0))
    return (
        cand.select("zip", "violations_per_property", "total_violations", "student_metric")
        .orderBy(F.col("violations_per_property").desc_nulls_last(), F.col("zip").asc())
        .limit(k)
    )


def zip_context_summary(totals: DataFrame, census: DataFrame, students: DataFrame) -> DataFrame:
    """Per ZIP: violation load beside census indicators and student numbers."""
    metric = student_metric_column(students)
    per_zip = students.select(
        S.std_zip(F.col("zip")).alias("zip"), (F.col(metric) if metric else F.lit(None)).cast("bigint").alias("_m")
    ).filter(F.col("zip") != "").groupBy("zip").agg(F.sum("_m").alias("_m"))
    acs = census.select(
        F.col("acs_zip").alias("zip"), "median_household_income", "renter_share", "vacancy_rate"
    ).groupBy("zip").agg(
        F.first("median_household_income").alias("median_household_income"),
        F.first("renter_share").alias("renter_share"),
        F.first("vacancy_rate").alias("vacancy_rate"),
    )
    out = totals.join(acs, "zip", "left").join(per_zip, "zip", "left")
    return out.select(
        "zip", "total_violations", "open_violations", "property_count", "median_household_income",
        "renter_share", "vacancy_rate", F.coalesce(F.col("_m"), F.lit(0)).cast("bigint").alias("student_metric"),
    )


# ------------------------------------------------------------------ trends

def district_trends(
    clean: DataFrame,
    *,
    date_col: str = "violdttm",
    district_cols: Sequence[str] = ("district", "neighborhood", "city_council_district", "council_district"),
    k: int = 5,
) -> DataFrame:
    """Monthly counts for the ``k`` districts with most dated rows, zero-filled.

    Months are those in which any of the ``k`` districts has a row. The grid
    of months by districts is built from the aggregated counts (at most
    ``k`` districts per month), never from raw rows; the ``k`` district names
    are the only values read back to the driver.
    """
    dcol = next((c for c in district_cols if c in clean.columns), None)
    if dcol is None:
        raise ValueError("no district column")
    dated = clean.filter(F.col(date_col).isNotNull() & F.col(dcol).isNotNull())
    monthly = dated.groupBy(
        F.date_trunc("month", F.col(date_col)).cast("timestamp_ntz").alias("month"), F.col(dcol).alias("district")
    ).agg(F.count(F.lit(1)).alias("violation_count"))
    top = [
        r["district"] for r in
        monthly.groupBy("district").agg(F.sum("violation_count").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("district").asc()).limit(k).collect()
    ]
    kept = monthly.filter(F.col("district").isin(top))
    months = kept.select("month").distinct()
    grid = months.select("month", F.explode(F.array(*[F.lit(d) for d in top])).alias("district")) if top else (
        months.select("month", F.lit(None).cast("string").alias("district")).limit(0)
    )
    return grid.join(kept, ["month", "district"], "left").select(
        "month", "district", F.coalesce(F.col("violation_count"), F.lit(0)).cast("bigint").alias("violation_count")
    )


def rolling_trend(clean: DataFrame, *, date_col: str = "violdttm", window: int = 12, min_periods: int = 3) -> DataFrame:
    """Counts per month (per year if under 12 distinct months) with a trailing mean.

    The mean covers this and the previous ``window - 1`` listed periods and
    is NULL while fewer than ``min_periods`` are available. The window runs
    over the aggregated series, which has one row per period.
    """
    dated = clean.filter(F.col(date_col).isNotNull())
    monthly = dated.groupBy(F.date_trunc("month", F.col(date_col)).cast("timestamp_ntz").alias("period")).agg(
        F.count(F.lit(1)).alias("violation_count")
    )
    n_months = monthly.count()
    if n_months >= 12:
        series = monthly
    else:
        series = monthly.groupBy(F.date_trunc("year", F.col("period")).cast("timestamp_ntz").alias("period")).agg(
            F.sum("violation_count").cast("bigint").alias("violation_count")
        )
    w = Window.orderBy("period").rowsBetween(-(window - 1), 0)
    return series.withColumn(
        "rolling_mean",
        F.when(F.count(F.lit(1)).over(w) >= min_periods, F.avg("violation_count").over(w)),
    ).orderBy("period")


# ------------------------------------------------------------------ diagnostics

def key_diagnostics(keyed: DataFrame) -> DataFrame:
    """Distinct keys, percent of keys seen once, percent of rows by key source (1 dp)."""
    per_key = keyed.groupBy("property_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("property_key_source").isin("address_zip", "address_only")).alias("_addr"),
        F.count_if(F.col("property_key_source") == "case_no").alias("_case"),
    )
    agg = per_key.agg(
        F.count(F.lit(1)).alias("distinct_property_keys"),
        F.count_if(F.col("_n") == 1).alias("_single"),
        F.sum("_n").alias("_rows"),
        F.sum("_addr").alias("_addr"),
        F.sum("_case").alias("_case"),
    )
    def pct(n: str, d: str) -> Column:
        return S.round_half_even(S.safe_ratio(F.col(n), F.col(d)) * 100, 1)

    return agg.select(
        "distinct_property_keys",
        pct("_single", "distinct_property_keys").alias("single_row_key_pct"),
        pct("_addr", "_rows").alias("address_key_row_pct"),
        pct("_case", "_rows").alias("case_key_row_pct"),
    )


def top_property_keys(keyed: DataFrame, *, k: int = 5) -> DataFrame:
    """The ``k`` keys with most rows, ties by key; a skew report."""
    return (
        keyed.groupBy("property_key").agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("property_key").asc())
        .limit(k)
    )


def missingness_profile(df: DataFrame, *, exclude: Sequence[str] = ("_ord",)) -> DataFrame:
    """Percent NULL per column, ranked descending (ties by name); one scan."""
    cols = [c for c in df.columns if c not in exclude]
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    long = agg.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"_n{i}") * F.lit(100.0) / F.col("_rows")).alias("null_pct"),
        ) for i, c in enumerate(cols)
    ])).alias("r")).select("r.*")
    w = Window.orderBy(F.col("null_pct").desc(), F.col("column_name").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_distinct_by_zip(keyed: DataFrame, *, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct property keys per standardised ZIP.

    ``rsd`` is the target relative standard deviation; 0.02 keeps almost all
    estimates within 5%.
    """
    return keyed.groupBy(S.std_zip(F.col("violation_zip")).alias("zip")).agg(
        F.approx_count_distinct("property_key", rsd).alias("approx_properties")
    )


# ------------------------------------------------------------------ compliance


def _group_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group as ``median``.

    Values are counted by whole number first; only those that share a whole
    number with a middle value are then ranked, so no task sorts a group.
    """
    values = values.select(*keys, value, F.floor(value).alias("_whole"))
    group = Window.partitionBy(*keys)
    counts = values.groupBy(*keys, "_whole").agg(F.count(F.lit(1)).alias("_n")).select(
        "*", F.sum("_n").over(group).alias("_total"), F.sum("_n").over(group.orderBy("_whole")).alias("_upto")
    )
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = counts.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high))
    rank = F.col("_upto") - F.col("_n") + F.row_number().over(Window.partitionBy(*keys, "_whole").orderBy(value))
    ranked = values.join(middle, [*keys, "_whole"]).withColumn("_rank", rank)
    return ranked.where(F.col("_rank").isin(low, high)).groupBy(*keys).agg(F.avg(value).alias("median"))


def compliance_by_district(violations: DataFrame, *, order_col: str = "_ord") -> DataFrame:
    """Cases, closures and days to close per district and year, by each case's latest landing."""
    row = F.struct("district", "status", "status_dttm", "violdttm")
    latest = violations.groupBy("case_no").agg(F.max_by(row, F.struct("ingested_at", order_col)).alias("r")).select("r.*")
    named = F.when(S.strip_ws(F.col("district")) != "", F.col("district")).otherwise("unknown")
    status = S.std_status(F.col("status"))
    micros = F.timestamp_diff("MICROSECOND", F.col("violdttm"), F.col("status_dttm"))
    cases = latest.where(F.col("violdttm").isNotNull()).select(
        named.alias("district"), F.year("violdttm").alias("year"),
        status.isin(*S.OPEN_STATUSES).alias("is_open"), status.isin(*S.CLOSED_STATUSES).alias("is_closed"),
        (micros / 86_400_000_000).alias("days"),
    )
    keys = ["district", "year"]
    totals = cases.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if("is_open").alias("open_cases"), F.count_if("is_closed").alias("closed_cases")
    )
    medians = _group_medians(cases.where("is_closed AND days >= 0"), keys, "days")
    return totals.join(medians, keys, "left").select(
        *keys, "cases", "open_cases", "closed_cases", (F.lit(100.0) * F.col("closed_cases") / F.col("cases")).alias("closed_pct"),
        F.col("median").alias("median_days_to_close"),
    )


def student_rental_concentration(students: DataFrame, addresses: DataFrame) -> DataFrame:
    """Student records and addresses per planning district and year, beside all addresses of the district.

    ``addresses`` is the clean address master. Records are counted per address
    and year before the join, so an address with many students is one row in it.
    """
    digits = F.regexp_replace("academic_year", "[^0-9]", "")
    street, zip_std = S.std_address(F.col("street_address")), S.std_zip(F.col("postal_code"))
    key = F.when((street != "") & (zip_std != ""), S.address_zip_key(street, zip_std))
    counted = students.groupBy(
        key.alias("_key"), F.when(F.length(digits) >= 4, F.substring(digits, 1, 4).cast("int")).alias("year")
    ).agg(F.count(F.lit(1)).alias("_n"))
    placed = counted.join(addresses.select(F.col("sam_address_zip_key").alias("_key"), "planning_district"), "_key", "left")
    found = placed.groupBy(F.coalesce("planning_district", F.lit("unmatched")).alias("planning_district"), "year").agg(
        F.sum("_n").alias("students"), F.count("planning_district").alias("student_addresses")
    )
    sizes = addresses.groupBy("planning_district").agg(F.count(F.lit(1)).alias("district_addresses"))
    share = F.lit(100.0) * F.col("student_addresses") / F.col("district_addresses")
    return found.join(sizes, "planning_district", "left").select(
        "planning_district", "year", "students", "student_addresses", "district_addresses", share.alias("student_address_pct")
    )

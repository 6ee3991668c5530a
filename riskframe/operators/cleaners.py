"""Table cleaners: conform each landed source into a standard, keyed table.

Every cleaner starts by conforming headers to snake case, resolves the
source's candidate column names against ``df.columns`` while the plan is
built, and then standardises with native column expressions in one
projection. Cleaners are idempotent: running one on its own output gives the
same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import standardize as S
from riskframe.operators.dedupe import dedupe_best_key, dedupe_keep_first, dedupe_nullable_ids
from riskframe.sources.tables import ORDER_COL, conform_columns, first_present


def _col_or_null(df: DataFrame, name: str | None, dtype: str = "string") -> Column:
    return F.col(name) if name and name in df.columns else F.lit(None).cast(dtype)


def _blank_to_null(c: Column) -> Column:
    s = S.strip_ws(c.cast("string"))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(c.cast("string"))


def _first_nonblank(df: DataFrame, names: Sequence[str]) -> Column:
    cols = [_blank_to_null(F.col(n)) for n in names if n in df.columns]
    return F.coalesce(*cols) if cols else F.lit(None).cast("string")


def _is_clean(df: DataFrame, name: str, sources: Sequence[str]) -> bool:
    """Whether ``df`` comes from a cleaner: it has ``name`` but nothing left to derive it from."""
    return name in df.columns and not first_present(df, sources)


def _keep(df: DataFrame, order_col: str) -> list[str]:
    return [order_col] if order_col in df.columns else []


# ------------------------------------------------------------------ violations

VIOLATION_COLUMNS: tuple[str, ...] = (
    "case_no", "status", "description", "code", "violation_stno", "violation_street",
    "violation_suffix", "violation_zip", "violator_name", "violdttm",
)


def clean_violations(
    df: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """First row per ``case_no`` with normalised status, parsed date and open flag.

    ``columns`` limits the output to those raw columns (when present); by
    default every raw column is kept. ``status`` is trimmed and lower-cased
    (NULL becomes ``unknown``), ``violdttm`` is parsed leniently and
    ``is_open_violation`` is 1 for open, pending and active cases.
    """
    df = conform_columns(df)
    if columns is not None:
        kept = [c for c in columns if c in df.columns]
        if kept:
            df = df.select(*kept, *_keep(df, order_col))
    if "case_no" in df.columns:
        df = dedupe_keep_first(df, ["case_no"], order_col=order_col)
    if "status" in df.columns:
        status = S.std_status("status")
    else:
        status = F.lit("unknown")
    out = df.withColumn("status", status)
    if "violdttm" in df.columns:
        out = out.withColumn("violdttm", S.parse_timestamp("violdttm", df.schema["violdttm"].dataType))
    return out.withColumn(
        "is_open_violation", F.col("status").isin(list(S.OPEN_STATUSES)).cast("int")
    )


def standardize_violation_addresses(
    df: DataFrame,
    *,
    missing_tokens: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``raw_address``, ``address_std``, ``zip_std`` and ``address_zip_key``.

    ``raw_address`` joins street number (``.0`` tail removed), street and
    suffix, skipping blanks; ``''`` when nothing is left. ``address_zip_key``
    is NULL when the standardised address is empty.
    """
    df = conform_columns(df)
    names = ("violation_stno", "violation_street", "violation_suffix")
    if _is_clean(df, "raw_address", names):
        raw = F.col("raw_address")
    else:
        raw = F.coalesce(S.assemble_address([_col_or_null(df, c) for c in names], missing_tokens=missing_tokens), F.lit(""))
    zip_name = first_present(df, ("violation_zip", "zip_std"))
    out = df.withColumns({"raw_address": raw, "zip_std": S.std_zip(_col_or_null(df, zip_name))})
    out = out.withColumn("address_std", S.std_address("raw_address"))
    key = S.address_zip_key(F.col("address_std"), F.col("zip_std"))
    return out.withColumn("address_zip_key", F.when(F.col("address_std") != "", key))


# ------------------------------------------------------------------ addresses

def clean_addresses(df: DataFrame, *, order_col: str = ORDER_COL, dedupe: bool = True) -> DataFrame:
    """Standardise the address master and keep one row per address-ZIP key.

    ``sam_address`` is the full address, else number, street and suffix.
    Rows without a usable key are dropped; the first row per key is kept.
    """
    df = conform_columns(df)
    full = first_present(df, ("full_address", "sam_address", "address", "street_address", "address_line_1", "location"))
    assembled = S.assemble_address(
        [_col_or_null(df, c) for c in ("street_number", "street_body", "street_full_suffix")],
        missing_tokens=None,
    )
    sam_address = F.coalesce(_blank_to_null(F.col(full)), assembled) if full else assembled
    id_src = {"map_par_id": first_present(df, ("map_par_id", "parcel")), "loc_id": first_present(df, ("loc_id",))}
    area_src = {
        "neighborhood": first_present(df, ("neighborhood", "mailing_neighborhood")),
        "ward": first_present(df, ("ward",)),
        "planning_district": first_present(df, ("planning_district",)),
    }
    sid = first_present(df, ("sam_address_id", "address_id"))
    out = df.select(
        (F.col(sid).cast("bigint") if sid else F.lit(None).cast("bigint")).alias("sam_address_id"),
        sam_address.alias("sam_address"),
        S.std_zip(_col_or_null(df, first_present(df, ("zip_code", "sam_zip", "zip")))).alias("sam_zip"),
        *[
            (S.std_id_of(df, src) if src else F.lit("")).alias(dst)
            for dst, src in id_src.items()
        ],
        *[(S.std_text(F.col(src)) if src else F.lit("")).alias(dst) for dst, src in area_src.items()],
        _col_or_null(df, first_present(df, ("latitude",)), "double").cast("double").alias("latitude"),
        _col_or_null(df, first_present(df, ("longitude",)), "double").cast("double").alias("longitude"),
        *_keep(df, order_col),
    )
    std_addr = S.std_address("sam_address")
    out = out.withColumn("sam_address_only_key", std_addr)
    out = out.withColumn(
        "sam_address_zip_key", S.address_zip_key(F.col("sam_address_only_key"), F.col("sam_zip"))
    )
    cols = [
        "sam_address_id", "sam_address", "sam_zip", "sam_address_zip_key", "sam_address_only_key",
        "map_par_id", "loc_id", "neighborhood", "ward", "planning_district", "latitude", "longitude",
    ]
    out = out.select(*cols, *_keep(out, order_col))
    if not dedupe:
        return out.filter(F.col("sam_address_zip_key") != "")
    return dedupe_best_key(
        out, ("sam_address_zip_key", "sam_address_only_key", "map_par_id", "loc_id"),
        key="sam_address_zip_key", order_col=order_col,
    )


# ------------------------------------------------------------------ assessments

def clean_assessments(df: DataFrame, *, order_col: str = ORDER_COL) -> DataFrame:
    """Standardise the tax roll: ids, owner name and flag, address and both keys."""
    df = conform_columns(df)
    ids = {}
    for name in ("pid", "gis_id", "map_par_id", "loc_id"):
        ids[name] = S.std_id_of(df, name) if name in df.columns else F.lit("").cast("string")
    number = first_present(df, ("st_num", "street_number"))
    street = first_present(df, ("st_name", "street_name"))
    parts_addr = S.assemble_address(
        [_col_or_null(df, number), _col_or_null(df, street)], missing_tokens=None
    )
    full = first_present(df, ("full_address", "property_address"))
    prop_addr = F.coalesce(parts_addr, _blank_to_null(F.col(full))) if full else parts_addr
    zip_col = first_present(df, ("zip_code", "zipcode", "zip"))
    owner = first_present(df, ("owner", "owner_clean"))
    keyed = _is_clean(df, "address_zip_key", ("zip_code", "zipcode", "zip"))
    passthrough = [
        c for c in (
            "cm_id", "lu_desc", "bldg_type", "own_occ", "land_sf", "gross_area", "total_value",
            "yr_built", "yr_remodel", "overall_cond", "unit_num", "st_num", "st_name", "zip_code", "owner",
        ) if c in df.columns
    ]
    out = df.select(
        *[v.alias(k) for k, v in ids.items()],
        prop_addr.alias("property_address"),
        S.std_zip(_col_or_null(df, zip_col)).alias("_zip_std"),
        (F.lit("") if not owner else F.col(owner) if owner == "owner_clean" else S.std_owner(F.col(owner))).alias("owner_clean"),
        *([F.col("address_zip_key").alias("_key")] if keyed else []),
        *passthrough,
        *_keep(df, order_col),
    )
    addr = S.std_address(F.col("property_address"))
    out = out.withColumn("address_only_key", addr)
    key = F.col("_key") if keyed else S.address_zip_key(F.col("address_only_key"), F.col("_zip_std"))
    out = out.withColumn("address_zip_key", key)
    out = out.withColumn("owner_available_flag", (F.col("owner_clean") != "").cast("int"))
    for c, t in (("lu_desc", "string"), ("bldg_type", "string"), ("total_value", "bigint"), ("yr_built", "bigint")):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    head = list(ASSESSMENT_OUTPUT_COLUMNS)
    rest = [c for c in passthrough if c not in head]
    return out.select(*head, *rest, *_keep(out, order_col))


# Published columns of the clean tax roll; the other attributes stay available to linkage.
ASSESSMENT_PUBLISHED_COLUMNS: tuple[str, ...] = (
    "pid", "gis_id", "map_par_id", "loc_id", "st_num", "st_name", "zip_code", "property_address", "address_zip_key",
    "address_only_key", "owner", "owner_clean", "owner_available_flag", "lu_desc", "bldg_type", "own_occ", "land_sf",
    "gross_area", "total_value", "yr_built", "yr_remodel", "overall_cond",
)
# Columns that every clean tax roll has, whatever its source lacks.
ASSESSMENT_OUTPUT_COLUMNS: tuple[str, ...] = (
    "pid", "gis_id", "map_par_id", "loc_id", "property_address", "address_zip_key", "address_only_key",
    "owner_clean", "owner_available_flag", "lu_desc", "bldg_type", "total_value", "yr_built",
)


# ------------------------------------------------------------------ parcels

def clean_parcels(df: DataFrame, *, order_col: str = ORDER_COL) -> DataFrame:
    """Normalise parcel and location ids; attributes pass through."""
    df = conform_columns(df)
    cols = [
        (S.std_id_of(df, "map_par_id") if "map_par_id" in df.columns else F.lit("")).alias("map_par_id"),
        (S.std_id_of(df, "loc_id") if "loc_id" in df.columns else F.lit("")).alias("loc_id"),
    ]
    for c, t in (("poly_type", "string"), ("source", "string"), ("plan_id", "string"), ("shape_area", "double")):
        cols.append(_col_or_null(df, c if c in df.columns else None, t).alias(c))
    return df.select(*cols, *_keep(df, order_col))


# ------------------------------------------------------------------ rental history

def clean_rental_history(df: DataFrame, *, order_col: str = ORDER_COL) -> DataFrame:
    """Standardise the rental registry; idempotent.

    Event columns are exposed under violation names (``date`` to
    ``violation_date`` and so on), owners cleaned, parcel id normalised and
    both address keys built from ``address`` (else ``full_address`` before
    its first comma) and ``zip_code``.
    """
    df = conform_columns(df)
    renames = (("date", "violation_date"), ("type", "violation_type"), ("description", "violation_description"))
    for src, dst in renames:
        if dst not in df.columns and src in df.columns:
            df = df.withColumn(dst, F.col(src))
    if "violation_date" in df.columns:
        df = df.withColumn("violation_date", S.parse_timestamp("violation_date", df.schema["violation_date"].dataType))
    par = first_present(df, ("map_par_id", "parcel"))
    map_par = S.std_id_of(df, par) if par else F.lit("")
    full_first = F.substring_index(_col_or_null(df, "full_address"), ",", 1)
    address = F.coalesce(_blank_to_null(_col_or_null(df, "address")), _blank_to_null(full_first))
    addr_std = S.std_address(address)
    zip_std = S.std_zip(_col_or_null(df, first_present(df, ("zip_code", "zip"))))
    owner_cols = [c for c in df.columns if ("owner" in c or "landlord" in c) and not c.endswith("_clean")]
    keys = {"address_only_key": addr_std, "address_zip_key": S.address_zip_key(addr_std, zip_std)}
    made = {k: v for k, v in keys.items() if not _is_clean(df, k, ("address", "full_address"))}
    out = df.withColumns({"map_par_id": map_par} | made)
    for c in owner_cols:
        out = out.withColumn(f"{c}_clean", S.std_owner(F.col(c)))
    return out


RENTAL_HISTORY_COLUMNS: tuple[str, ...] = (
    "sam_id", "map_par_id", "address_zip_key", "address_only_key", "owner_clean",
    "violation_date", "violation_type", "violation_description",
)


# ------------------------------------------------------------------ service requests

def clean_service_requests(df: DataFrame, *, order_col: str = ORDER_COL, dedupe: bool = True) -> DataFrame:
    """Unify the legacy and new request schemas row by row.

    De-duplicates on ``case_enquiry_id`` then ``case_id`` (NULL ids kept),
    then derives address, ZIP, open and close dates, the address-ZIP key and
    a housing-related flag from the request's text.
    """
    df = conform_columns(df)
    if dedupe:
        df = dedupe_nullable_ids(df, ["case_enquiry_id", "case_id"], order_col=order_col)
    number_street = S.assemble_address(
        [_col_or_null(df, "street_number"), _col_or_null(df, "street_name")], missing_tokens=None
    ) if "street_name" in df.columns else F.lit(None).cast("string")
    def before_comma(n: str) -> Column:
        return _blank_to_null(F.substring_index(F.col(n), ",", 1))

    address = F.coalesce(
        _first_nonblank(df, ["location_street_name"]),
        number_street,
        _first_nonblank(df, ["address", "street_address", "address_line_1"]),
        *[before_comma(n) for n in ("full_address", "location") if n in df.columns],
        _first_nonblank(df, ["service_request_address"]),
    )
    zip_names = ("location_zipcode", "zip_code", "zipcode", "zip", "service_request_zip")
    zip_cols = [S.std_zip(F.col(n)) for n in zip_names if n in df.columns]
    zip_std = F.coalesce(*[F.when(z != "", z) for z in zip_cols], F.lit("")) if zip_cols else F.lit("")

    def dt(names: Sequence[str]) -> Column:
        cols = [S.parse_timestamp(n, df.schema[n].dataType) for n in names if n in df.columns]
        return F.coalesce(*cols) if cols else F.lit(None).cast("timestamp_ntz")

    text_cols = [c for c in ("case_title", "reason", "type", "service_name", "subject", "queue") if c in df.columns]
    if _is_clean(df, "housing_related_request_flag", text_cols):
        flag = F.col("housing_related_request_flag")
    else:
        flag = S.keyword_flag(S.joined_text(text_cols), S.HOUSING_REQUEST_TERMS) if text_cols else F.lit(0)
    out = df.withColumns({
        "service_request_address": address,
        "service_request_zip": zip_std,
        "service_request_open_date": dt(["open_dt", "open_date", "opened", "date", "service_request_open_date"]),
        "service_request_closed_date": dt(["closed_dt", "close_date", "closed_date", "service_request_closed_date"]),
        "housing_related_request_flag": flag.cast("int"),
        "service_request_record_count": F.lit(1),
    })
    addr_std = S.std_address(F.col("service_request_address"))
    key = S.address_zip_key(addr_std, F.col("service_request_zip"))
    out = out.withColumn("address_zip_key", F.when(addr_std != "", key))
    for c, t in (("case_enquiry_id", "bigint"), ("case_id", "string")):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out


SERVICE_REQUEST_COLUMNS: tuple[str, ...] = (
    "case_enquiry_id", "case_id", "service_request_address", "service_request_zip",
    "service_request_open_date", "service_request_closed_date", "address_zip_key",
    "housing_related_request_flag", "service_request_record_count",
)


# ------------------------------------------------------------------ permits

def clean_permits(df: DataFrame, *, order_col: str = ORDER_COL) -> DataFrame:
    """Standardise permits: ids, address key, issue date and keyword flags."""
    df = conform_columns(df)
    par = first_present(df, ("map_par_id", "parcel_id"))
    pid = first_present(df, ("pid", "property_id"))
    addr_name = first_present(df, ("address", "permit_address"))
    zip_name = first_present(df, ("zip", "zip_code", "permit_zip"))
    date_name = first_present(df, ("issued_date", "issue_date", "permit_issue_date"))
    text_cols = [c for c in ("worktype", "permittypedescr", "description", "comments", "permit_type") if c in df.columns]
    addr_std = S.std_address(_col_or_null(df, addr_name))
    zip_std = S.std_zip(_col_or_null(df, zip_name))
    key = S.address_zip_key(addr_std, zip_std)
    text = S.joined_text(text_cols)
    flags = {
        "major_permit_flag": S.keyword_flag(text, S.MAJOR_PERMIT_TERMS),
        "occupancy_related_permit_flag": S.keyword_flag(text, S.OCCUPANCY_PERMIT_TERMS),
    }
    out = df.withColumns({
        "map_par_id": S.std_id_of(df, par) if par else F.lit(""),
        "pid": S.std_id_of(df, pid) if pid else F.lit(""),
        "permit_address": _col_or_null(df, addr_name),
        "permit_zip": zip_std,
        "address_zip_key": F.when(addr_std != "", key),
        "permit_issue_date": S.parse_epoch_or_text(F.col(date_name), df.schema[date_name].dataType)
        if date_name else F.lit(None).cast("timestamp_ntz"),
        "permit_record_count": F.lit(1),
        **{name: flag for name, flag in flags.items() if not _is_clean(df, name, text_cols)},
    })
    if "objectid" not in out.columns:
        out = out.withColumn("objectid", F.lit(None).cast("bigint"))
    return out


PERMIT_COLUMNS: tuple[str, ...] = (
    "objectid", "map_par_id", "pid", "permit_address", "permit_zip", "address_zip_key",
    "permit_issue_date", "major_permit_flag", "occupancy_related_permit_flag", "permit_record_count",
)


# ------------------------------------------------------------------ census

CENSUS_CODES = {
    "median_household_income": "b19013_001e",
    "median_gross_rent": "b25064_001e",
    "total_tenure": "b25003_001e",
    "renter_occupied": "b25003_003e",
    "total_housing_units": "b25002_001e",
    "vacant_housing_units": "b25002_003e",
    "total_population": "b01003_001e",
}
# Census age bands for residents aged 18 to 34 (male 007-010, female 031-034).
YOUNG_ADULT_BANDS: tuple[str, ...] = (
    "b01001_007e", "b01001_008e", "b01001_009e", "b01001_010e",
    "b01001_031e", "b01001_032e", "b01001_033e", "b01001_034e",
)


def census_indicators(df: DataFrame) -> DataFrame:
    """Per census ZIP: income, rent, renter share, vacancy and young-adult share.

    Accepts friendly or coded column names. Negative sentinel values and
    zero or NULL denominators give NULL.
    """
    df = conform_columns(df)

    def num(friendly: str) -> Column:
        name = first_present(df, (friendly, CENSUS_CODES[friendly]))
        c = F.col(name).try_cast("bigint") if name else F.lit(None).cast("bigint")
        return F.when(c >= 0, c)

    def share(name: str, part: Column, whole: str) -> Column:
        made = _is_clean(df, name, (whole, CENSUS_CODES[whole]))
        return (F.col(name) if made else S.safe_ratio(part, num(whole))).alias(name)

    zip_name = first_present(df, ("acs_zip", "zip_code_tabulation_area", "zcta", "zip", "zip_code"))
    from_name = F.regexp_extract(_col_or_null(df, first_present(df, ("name",))), r"(\d{5})", 1)
    raw_zip = F.coalesce(_blank_to_null(_col_or_null(df, zip_name)), _blank_to_null(from_name))
    bands = [F.coalesce(F.col(b).try_cast("bigint"), F.lit(0)) for b in YOUNG_ADULT_BANDS if b in df.columns]
    young = sum(bands[1:], bands[0]) if bands else F.lit(0)
    out = df.select(
        S.std_zip(raw_zip).alias("acs_zip"),
        num("median_household_income").alias("median_household_income"),
        num("median_gross_rent").alias("median_gross_rent"),
        share("renter_share", num("renter_occupied"), "total_tenure"),
        share("vacancy_rate", num("vacant_housing_units"), "total_housing_units"),
        share("young_adult_share", young, "total_population"),
    )
    return out.filter(F.col("acs_zip") != "")


# ------------------------------------------------------------------ student housing

def student_housing_grain(df: DataFrame) -> str:
    """``row_level`` with an address column, ``summary_level`` with only an area column."""
    cols = [c.lower() for c in df.columns]
    if any("address" in c for c in cols):
        return "row_level"
    if any(c in ("zip", "zip_code", "zipcode", "neighborhood") for c in cols):
        return "summary_level"
    return "unknown"


def clean_student_housing(df: DataFrame) -> DataFrame:
    """Standardise student housing: ZIP, year, school names, grain label."""
    df = conform_columns(df)
    grain = student_housing_grain(df)
    out = df
    for c in df.columns:
        if any(w in c for w in ("school", "institution", "university", "college")) and not c.endswith("_clean"):
            out = out.withColumn(f"{c}_clean", S.std_text(F.col(c)))
        if "year" in c:
            out = out.withColumn(c, S.std_year(F.col(c)))
        if ("zip" in c or c == "postal_code") and not isinstance(df.schema[c].dataType, T.StructType):
            out = out.withColumn(c, S.std_zip(F.col(c)))
    if "neighborhood" in out.columns:
        out = out.withColumn("neighborhood", S.std_text(F.col("neighborhood")))
    addr = first_present(out, ("address", "street_address", "full_address"))
    zip_col = first_present(out, ("zip", "zip_code", "zipcode", "postal_code"))
    if addr and zip_col:
        key = S.address_zip_key(S.std_address(F.col(addr)), F.col(zip_col))
        out = out.withColumn("address_zip_key", F.when(S.std_address(F.col(addr)) != "", key))
    return out.withColumn("grain", F.lit(grain))

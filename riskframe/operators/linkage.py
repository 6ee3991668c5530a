"""Record linkage: attach context layers to properties through ordered fallback keys.

The core operator is ``cascade_lookup``. Given ordered key pairs, each output
column takes the first non-NULL value over the pairs, where each pair
contributes the *first right-hand row* (in row order) carrying that key.

Instead of one left join per pair (which would reshuffle the growing property
table once per key), all pairs are resolved together:

1. the right side is unpivoted to ``(pair, key, row)`` and reduced to the
   first row per ``(pair, key)`` with a partial + final ``min_by``;
2. the left side is unpivoted to ``(pair, key, property_key)`` with NULL and
   empty keys dropped before the shuffle (blank keys never link and would be
   the worst skew);
3. one inner equi-join on ``(pair, key)`` and one ``groupBy(property_key)``
   choosing each column from the lowest pair that has it;
4. a left join on the property key, by which these rows are dealt already, so
   the row count never changes and only the columns in use travel.

The number of shuffles is constant in the number of pairs, and AQE may turn
any of the joins into a broadcast join when the measured side is small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.operators import features as FE
from riskframe.operators.joins import left_join_known
from riskframe.sources.tables import ORDER_COL


@dataclass(frozen=True)
class KeyPair:
    """A left column matched to a right column; ``identifier`` pairs compare as ids."""

    left: str
    right: str
    identifier: bool = False


def _join_key(col: Column, identifier: bool) -> Column:
    c = col.cast("string")
    return S.id_join_key(c) if identifier else S.key_or_null(c)


def _usable_pairs(left: DataFrame, right: DataFrame, pairs: Sequence[KeyPair]) -> list[tuple[int, KeyPair]]:
    return [(i, p) for i, p in enumerate(pairs) if p.left in left.columns and p.right in right.columns]


def _pick_first_by_pair(
    left: DataFrame,
    right_long: DataFrame,
    usable: Sequence[tuple[int, KeyPair]],
    columns: Sequence[str],
    names: dict[str, str],
    key: str,
) -> DataFrame:
    """Resolve all pairs with one join and one aggregation, then add what was found to ``left``.

    Each left row is unpivoted into one row per usable pair, of the key values
    only; pairs with a NULL or empty key are dropped before the shuffle. After
    the join on (pair, key), one ``groupBy(key)`` picks, per column, the value
    from the lowest pair that has one. Rows of ``left`` without a match get NULLs.
    """
    probes = [F.struct(F.lit(i).alias("pair"), _join_key(F.col(p.left), p.identifier).alias("jk")) for i, p in usable]
    left_long = left.select(F.col(key), F.explode(F.array(*probes)).alias("_p")).select(key, "_p.pair", "_p.jk")
    matched = left_long.filter(F.col("jk").isNotNull()).join(right_long, ["pair", "jk"])
    picked = matched.groupBy(key).agg(*[
        F.min_by(F.col(f"_v.{c}"), F.when(F.col(f"_v.{c}").isNotNull(), F.col("pair"))).alias(names[c])
        for c in columns
    ])
    return left.join(picked, key, "left").select(*left.columns, *[names[c] for c in columns])


def cascade_lookup(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[KeyPair],
    columns: Sequence[str],
    *,
    prefix: str = "",
    key: str = "property_key",
    order_col: str = ORDER_COL,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Left-side rows with ``columns`` looked up through ``pairs`` in order.

    Output names are ``prefix + column`` (or ``rename[column]``). ``key``
    must be unique on the left. Pairs with a missing column are skipped.
    """
    rename = rename or {}
    names = {c: rename.get(c, prefix + c) for c in columns}
    cols = [c for c in columns if c in right.columns]
    usable = _usable_pairs(left, right, pairs)
    if not usable or not cols:
        out = left
        for c in columns:
            dtype = right.schema[c].dataType if c in right.columns else "string"
            out = out.withColumn(names[c], F.lit(None).cast(dtype))
        return out
    order = F.col(order_col) if order_col in right.columns else F.monotonically_increasing_id()
    value = F.struct(*[F.col(c) for c in cols])
    right_long = right.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pair"), _join_key(F.col(p.right), p.identifier).alias("jk"))
            for i, p in usable
        ])).alias("_p"),
        value.alias("_v"),
        order.alias("_o"),
    ).select("_p.pair", "_p.jk", "_v", "_o").filter(F.col("jk").isNotNull())
    right_first = right_long.groupBy("pair", "jk").agg(F.min_by("_v", "_o").alias("_v"))
    out = _pick_first_by_pair(left, right_first, usable, cols, names, key)
    for c in columns:
        if c not in cols:
            out = out.withColumn(names[c], F.lit(None).cast("string"))
    return out


def rollups_by_pairs(
    left: DataFrame,
    source: DataFrame,
    pairs: Sequence[KeyPair],
    rollup,
    columns: Sequence[str],
    *,
    key: str = "property_key",
) -> DataFrame:
    """Per column, the first non-NULL rollup value over ``pairs`` in order, from one scan of ``source``.

    Counts are never added across keys; no match leaves NULL.

    Each source row is exploded into one row per distinct right-hand key it
    carries, tagged with that key's position, and ``rollup(rows, key_col)``
    aggregates them in a single ``groupBy`` over (position, key), so the
    source is read and shuffled once however many keys the cascade tries.
    Partial aggregation runs before the shuffle, so a key holding a large
    share of the rows reaches the shuffle as one row per map task.
    Pairs sharing a right-hand column share its rollup rows.
    """
    usable = [(i, p) for i, p in enumerate(pairs) if p.left in left.columns and p.right in source.columns]
    if not usable:
        out = left
        for c in columns:
            out = out.withColumn(c, F.lit(None).cast("bigint"))
        return out
    sources: list[tuple[str, bool]] = []
    for _, p in usable:
        if (p.right, p.identifier) not in sources:
            sources.append((p.right, p.identifier))
    keys = F.array(*[
        F.struct(F.lit(s).alias("src"), _join_key(F.col(right), ident).alias("jk"))
        for s, (right, ident) in enumerate(sources)
    ])
    rows = source.select("*", F.explode(keys).alias("_rk")).filter(F.col("_rk.jk").isNotNull())
    rolled = rollup(rows, "_rk")
    pair_ids = [F.array(*[F.lit(i) for i, p in usable if (p.right, p.identifier) == src]) for src in sources]
    pairs_of_source = F.when(F.col("_rk.src") == 0, pair_ids[0])
    for s, ids in enumerate(pair_ids[1:], start=1):
        pairs_of_source = pairs_of_source.when(F.col("_rk.src") == s, ids)
    right_long = rolled.select(
        F.explode(pairs_of_source).alias("pair"),
        F.col("_rk.jk").alias("jk"),
        F.struct(*[F.col(c) for c in columns]).alias("_v"),
    )
    return _pick_first_by_pair(left, right_long, usable, columns, {c: c for c in columns}, key)


# ------------------------------------------------------------------ layers

def with_address_keys(features: DataFrame) -> DataFrame:
    """Add ``address_zip_key`` and ``address_only_key`` to property features.

    The address-ZIP key is the property key itself when it was built from an
    address and a ZIP; the address-only key is the standardised street.
    """
    return features.withColumns({
        "address_zip_key": F.when(F.col("property_key_source") == "address_zip", F.col("property_key")),
        "address_only_key": S.key_or_null(F.coalesce(F.col("violation_st"), F.lit(""))),
    })


ADDRESS_PAIRS = (
    KeyPair("address_zip_key", "sam_address_zip_key"),
    KeyPair("address_only_key", "sam_address_only_key"),
)
ADDRESS_COLUMNS = (
    "address_id", "sam_address_id", "map_par_id", "loc_id", "gis_id", "pid", "neighborhood", "planning_district",
    "district", "ward", "latitude", "longitude",
)


def link_addresses(properties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Address-master ids, area names and coordinates by address-ZIP key, then address."""
    cols = [c for c in ADDRESS_COLUMNS if c in addresses.columns]
    rename = {c: f"sam_{c}" for c in cols}
    rename["sam_address_id"] = "sam_address_id"
    return cascade_lookup(properties, addresses, ADDRESS_PAIRS, cols, rename=rename)


ASSESSMENT_PAIRS = (
    KeyPair("sam_map_par_id", "map_par_id", True),
    KeyPair("sam_loc_id", "loc_id", True),
    KeyPair("sam_gis_id", "gis_id", True),
    KeyPair("sam_pid", "pid", True),
    KeyPair("address_zip_key", "address_zip_key"),
    KeyPair("address_only_key", "address_only_key"),
)
ASSESSMENT_COLUMNS = (
    "map_par_id", "loc_id", "gis_id", "pid", "cm_id", "lu_desc", "bldg_type", "owner_clean",
    "owner_available_flag", "own_occ", "land_sf", "gross_area", "total_value", "yr_built", "yr_remodel",
    "overall_cond", "property_address", "unit_num",
)


def link_assessments(properties: DataFrame, assessments: DataFrame) -> DataFrame:
    """Tax-roll ids, land use, owner and value via address-master ids, then address keys."""
    cols = [c for c in ASSESSMENT_COLUMNS if c in assessments.columns]
    return cascade_lookup(properties, assessments, ASSESSMENT_PAIRS, cols, prefix="assessment_")


PARCEL_PAIRS = (
    KeyPair("assessment_loc_id", "loc_id", True),
    KeyPair("assessment_map_par_id", "map_par_id", True),
    KeyPair("sam_loc_id", "loc_id", True),
    KeyPair("sam_map_par_id", "map_par_id", True),
)
PARCEL_COLUMNS = ("poly_type", "source", "plan_id", "shape_area")


def link_parcels(properties: DataFrame, parcels: DataFrame) -> DataFrame:
    """Parcel polygon type, source, plan and area via assessment and address ids."""
    return cascade_lookup(properties, parcels, PARCEL_PAIRS, PARCEL_COLUMNS, prefix="parcel_")


RENTAL_PAIRS = (
    KeyPair("assessment_map_par_id", "map_par_id", True),
    KeyPair("assessment_loc_id", "loc_id", True),
    KeyPair("assessment_gis_id", "gis_id", True),
    KeyPair("assessment_pid", "pid", True),
    KeyPair("sam_map_par_id", "map_par_id", True),
    KeyPair("sam_loc_id", "loc_id", True),
    KeyPair("address_zip_key", "address_zip_key"),
    KeyPair("address_only_key", "address_only_key"),
)
RENTAL_COLUMNS = ("rentsmart_record_count", "rentsmart_history_flag", "rentsmart_complaint_indicator")


def choose_rental_key(properties: DataFrame, rental: DataFrame) -> KeyPair | None:
    """First key pair present on both sides whose right column holds any non-empty value."""
    usable = [p for p in RENTAL_PAIRS if p.left in properties.columns and p.right in rental.columns]
    if not usable:
        return None
    rights = sorted({p.right for p in usable})
    probe = rental.agg(*[
        F.count_if(F.col(c).isNotNull() & (F.col(c).cast("string") != "")).alias(c) for c in rights
    ]).first()
    for p in usable:
        if probe[p.right]:
            return p
    return None


def link_rental_history(
    properties: DataFrame, rental: DataFrame, *, pair: KeyPair | None = None
) -> tuple[DataFrame, str]:
    """Rental counts and complaint indicator through one key for the whole table.

    Returns the joined table and the join type (``identifier_exact``,
    ``address_zip_approximate``, ``address_only_approximate`` or ``skipped``).
    """
    pair = pair or choose_rental_key(properties, rental)
    if pair is None:
        out = properties
        for c in RENTAL_COLUMNS:
            out = out.withColumn(c, F.lit(None).cast("bigint" if c.endswith("count") else "int"))
        return out, "skipped"
    rollup = FE.rental_history_rollup(rental.withColumn("_jk", _join_key(F.col(pair.right), pair.identifier)), key="_jk")
    joined = properties.withColumn("_jk", _join_key(F.col(pair.left), pair.identifier))
    joined = left_join_known(joined, rollup, "_jk").drop("_jk")
    kind = "identifier_exact" if pair.identifier else f"{pair.left.replace('_key', '')}_approximate"
    return joined, kind


SERVICE_REQUEST_PAIRS = (
    KeyPair("sam_map_par_id", "map_par_id", True),
    KeyPair("sam_loc_id", "loc_id", True),
    KeyPair("address_zip_key", "address_zip_key"),
)
SERVICE_REQUEST_COLUMNS = (
    "service_request_count", "housing_related_service_request_count", "housing_related_service_request_flag",
    "service_requests_365d", "last_service_request_date", "min_days_since_service_request",
)


def link_service_requests(
    properties: DataFrame, requests: DataFrame, *, as_of: dt.datetime | None = None
) -> DataFrame:
    """Request rollups per key, first matching key among parcel id, location id, address-ZIP."""
    if as_of is None:
        as_of = FE.max_timestamp(requests, "service_request_open_date")

    def rollup(rows: DataFrame, key: str) -> DataFrame:
        return FE.service_request_rollup(rows, key=key, as_of=as_of)

    return rollups_by_pairs(properties, requests, SERVICE_REQUEST_PAIRS, rollup, SERVICE_REQUEST_COLUMNS)


PERMIT_PAIRS = (
    KeyPair("assessment_map_par_id", "map_par_id", True),
    KeyPair("assessment_pid", "pid", True),
    KeyPair("sam_map_par_id", "map_par_id", True),
    KeyPair("sam_loc_id", "loc_id", True),
    KeyPair("address_zip_key", "address_zip_key"),
)
PERMIT_COLUMNS = (
    "permit_count", "major_permit_count", "major_permit_flag", "occupancy_related_permit_count",
    "occupancy_related_permit_flag", "permits_730d", "last_permit_date", "min_days_since_permit",
)


def link_permits(properties: DataFrame, permits: DataFrame, *, as_of: dt.datetime | None = None) -> DataFrame:
    """Permit rollups per key, via parcel ids, then location id, then address-ZIP key.

    All keys' rollups come from one scan and one aggregation of the permits;
    pairs on the same right column share its rollup rows.
    """
    if as_of is None:
        as_of = FE.max_timestamp(permits, "permit_issue_date")

    def rollup(rows: DataFrame, key: str) -> DataFrame:
        return FE.permit_rollup(rows, key=key, as_of=as_of)

    return rollups_by_pairs(properties, permits, PERMIT_PAIRS, rollup, PERMIT_COLUMNS)


CENSUS_COLUMNS = ("median_household_income", "median_gross_rent", "renter_share", "vacancy_rate", "young_adult_share")


def link_census(properties: DataFrame, census: DataFrame, *, zip_col: str = "violation_zip") -> DataFrame:
    """Left join census indicators on the standardised ZIP; duplicate census ZIPs repeat rows."""
    right = census.select(
        F.col("acs_zip"), *[F.col(c).alias(f"acs_{c}") for c in CENSUS_COLUMNS if c in census.columns]
    ).withColumn("_jz", S.key_or_null(S.std_zip(F.col("acs_zip"))))
    left = properties.withColumn("_jz", S.key_or_null(S.std_zip(F.col(zip_col))))
    return left_join_known(left, right, "_jz").drop("_jz")


def coverage_flags(df: DataFrame) -> DataFrame:
    """Eight 0/1 coverage flags; a flag is 0 when its layer's columns are absent."""

    def any_notnull(cols: Sequence[str]) -> Column:
        present = [F.col(c).isNotNull() for c in cols if c in df.columns]
        if not present:
            return F.lit(0)
        expr = present[0]
        for p in present[1:]:
            expr = expr | p
        return expr.cast("int")

    def positive(col: str) -> Column:
        return (F.coalesce(F.col(col), F.lit(0)) > 0).cast("int") if col in df.columns else F.lit(0)

    sam_cols = [c for c in df.columns if c.startswith("sam_")]
    assess_ids = ["assessment_map_par_id", "assessment_loc_id", "assessment_gis_id", "assessment_pid"]
    parcel_cols = [c for c in df.columns if c.startswith("parcel_")]
    acs = ["acs_zip"]
    owner = (
        (F.coalesce(F.col("assessment_owner_clean"), F.lit("")) != "").cast("int")
        if "assessment_owner_clean" in df.columns else F.lit(0)
    )
    return df.withColumns({
        "sam_match_flag": any_notnull(sam_cols).cast("int"),
        "assessment_match_flag": any_notnull(assess_ids).cast("int"),
        "owner_data_available_flag": owner.cast("int"),
        "parcel_context_flag": any_notnull(parcel_cols).cast("int"),
        "rentsmart_match_flag": positive("rentsmart_record_count").cast("int"),
        "service_request_context_flag": positive("service_request_count").cast("int"),
        "permit_context_flag": positive("permit_count").cast("int"),
        "acs_context_flag": any_notnull(acs).cast("int"),
    })


COVERAGE_FLAGS = (
    "sam_match_flag", "assessment_match_flag", "owner_data_available_flag", "parcel_context_flag",
    "rentsmart_match_flag", "service_request_context_flag", "permit_context_flag", "acs_context_flag",
)


def match_rates(flags: DataFrame, flag_cols: Sequence[str] = COVERAGE_FLAGS) -> DataFrame:
    """Per flag: percent of properties flagged (1 dp, half-even) and their count.

    One global aggregate, then an unpivot of its single row.
    """
    present = [c for c in flag_cols if c in flags.columns]
    agg = flags.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in present],
        *[F.sum(F.col(c)).cast("bigint").alias(f"n_{c}") for c in present],
    )
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("layer"),
            S.round_half_even(F.col(f"m_{c}") * 100, 1).alias("match_pct"),
            F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias("matched_properties"),
        )
        for c in present
    ]))
    return agg.select(rows.alias("r")).select("r.*")


#: Each layer's name in the diagnostics, its table and its coverage flag.
LAYERS = (
    ("sam", "addresses", "sam_match_flag"),
    ("property_assessment", "assessments", "assessment_match_flag"),
    ("parcels", "parcels", "parcel_context_flag"),
    ("rentsmart", "rental_history", "rentsmart_match_flag"),
    ("service_requests", "service_requests", "service_request_context_flag"),
    ("permits", "permits", "permit_context_flag"),
    ("acs", "census_zip", "acs_context_flag"),
)
EXACT_JOINS = {
    "property_assessment": "identifier_exact_via_sam_or_address_fallback",
    "parcels": "identifier_exact_via_assessment_or_sam",
    "acs": "zip_exact",
}


def linkage_diagnostics(table: DataFrame, joins: dict[str, str], supplied: set[str]) -> DataFrame:
    """Per context layer: whether its table was supplied, how it was joined and the percent of properties matched.

    ``table`` has the coverage flags, ``joins`` the way each table was joined.
    """
    found = {r["layer"]: r for r in match_rates(table).collect()}
    rows = []
    for layer, name, flag in LAYERS:
        matched = found[flag]["matched_properties"] if name in supplied else 0
        kind = EXACT_JOINS.get(layer)
        if layer == "rentsmart" and joins[name] in ("identifier_exact", "address_zip_approximate"):
            kind = joins[name]
        elif layer in ("service_requests", "permits") and matched:
            kind = "identifier_or_address_joined"
        elif kind is None and layer != "sam":
            kind = "identifier_or_address_fallback"
        rate = found[flag]["match_pct"] if name in supplied else None
        rows.append((layer, name in supplied, kind, float(rate or 0)))
    return table.sparkSession.createDataFrame(rows, "layer string, loaded boolean, join_type string, match_rate_pct double")


def link_students_by_address(properties: DataFrame, students: DataFrame) -> DataFrame:
    """One-to-many left join of row-level student records on the address-ZIP key.

    Student columns whose names clash with property columns get ``_student``.
    """
    right = students
    for c in students.columns:
        if c != "address_zip_key" and c in properties.columns:
            right = right.withColumnRenamed(c, f"{c}_student")
    right = right.filter(F.col("address_zip_key").isNotNull() & (F.col("address_zip_key") != ""))
    return left_join_known(properties, right, "address_zip_key")


def zip_violation_totals(features: DataFrame, *, zip_col: str = "violation_zip") -> DataFrame:
    """Per non-empty standardised ZIP: total and open violations and distinct properties."""
    z = S.std_zip(F.col(zip_col))
    return (
        features.withColumn("zip", z)
        .filter(F.col("zip") != "")
        .groupBy("zip")
        .agg(
            F.sum("total_violations").cast("bigint").alias("total_violations"),
            F.sum("open_violations").cast("bigint").alias("open_violations"),
            F.count_distinct("property_key").alias("property_count"),
        )
    )


def link_students_by_zip(features: DataFrame, students: DataFrame, *, zip_col: str = "violation_zip") -> DataFrame:
    """ZIP totals left-joined to student rows of the same standardised ZIP.

    A ZIP reported twice gives two rows repeating the same totals.
    """
    totals = zip_violation_totals(features, zip_col=zip_col)
    s = students.withColumn("_jz", S.key_or_null(S.std_zip(F.col("zip")))).drop("zip")
    return totals.join(s, totals["zip"] == s["_jz"], "left").drop("_jz")

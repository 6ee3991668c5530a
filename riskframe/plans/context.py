"""Shared building blocks for jobs: table loading and the standard derivations.

Each job reads the landed tables from a base folder holding
``<name>.parquet`` and derives what it needs. The helpers here are the
common prefixes of those plans (clean violations, keyed violations,
property features, linked layers) so every job states its plan the same way.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import cleaners as C
from riskframe.operators import dedupe as D
from riskframe.operators import features as FE
from riskframe.operators import linkage as L
from riskframe.operators import quality as Q
from riskframe.sources import io
from riskframe.sources.tables import read_table, table_path


def session_timestamps(df: DataFrame) -> DataFrame:
    """Wall-clock ``timestamp_ntz`` columns as session-time-zone ``timestamp`` columns.

    The landed tables carry naive timestamps; jobs publish plain
    ``timestamp`` columns, which read back as the same wall-clock values in
    the session time zone.
    """
    casts = {f.name: F.col(f.name).cast("timestamp") for f in df.schema.fields
             if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(casts) if casts else df


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a ``(spark, base_dir)`` job; its result carries published column types."""

    @functools.wraps(fn)
    def run(*args, **kwargs) -> DataFrame:
        return session_timestamps(fn(*args, **kwargs))

    return run


def load(spark: SparkSession, base_dir: str, name: str, *, ordered: bool = True) -> DataFrame:
    """Table ``name`` from ``base_dir``, with the row-order column unless ``ordered`` is False."""
    return read_table(spark, table_path(base_dir, name), order_col="_ord" if ordered else None)


def has_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether ``<base_dir>/<name>.parquet`` exists (optional context layers)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def publish(
    spark: SparkSession, df: DataFrame, name: str, *, out_dir: str | None = None, keep_order: bool = False
) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh run folder and read it back.

    Reading the written table back cuts the lineage, so later stages start
    from stored files rather than recomputing upstream shuffles. With
    ``keep_order`` the landed row order (``_ord``) is stored too, for stages
    that take the first row per key.
    """
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else io.output_root(spark, name)
    io.write_table(df if keep_order else df.drop("_ord"), path)
    return spark.read.parquet(path)


def clean_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per case with normalised status, open flag and the date column that holds dates (all raw columns kept)."""
    return C.clean_violations(Q.dated_by_event_time(load(spark, base_dir, "violations")))


def keyed_violations(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean violations with standardised address, ZIP, property key and severity."""
    clean = clean if clean is not None else clean_violations(spark, base_dir)
    return FE.with_severity(FE.assign_property_keys(FE.supplement_violations(clean)))


#: What features, diagnostics and the model read of a keyed violation.
CASE_COLUMNS = (
    "case_no", "property_key", "property_key_source", "violation_st", "violation_zip", "status", "is_open_violation",
    "violdttm", "severity", "violationtype", "violationtype_descr", "description",
)


def case_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(*[c for c in CASE_COLUMNS if c in keyed.columns])


@dataclass
class Features:
    """Property features and the reference date they were measured at."""

    table: DataFrame
    reference_date: dt.datetime | None


def property_features(keyed: DataFrame) -> Features:
    """Per-property features, measured at the latest violation date."""
    ref = FE.max_timestamp(keyed, "violdttm")
    return Features(FE.property_features(keyed, reference_date=ref), ref)


def stored_keyed_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed violations written once, so later actions read stored rows.

    The reference-date probe, the feature aggregate and any diagnostics
    each need the keyed rows; reading them back from one written table
    avoids repeating the case de-duplication shuffle and the address
    standardisation for every action. Only ``CASE_COLUMNS`` are stored.
    """
    return publish(spark, case_columns(keyed_violations(spark, base_dir)), "keyed_violations")


def features_from(spark: SparkSession, base_dir: str) -> Features:
    """Property features over stored keyed violations, stored too."""
    cases = case_columns(keyed_violations(spark, base_dir)).drop("case_no", "severity", "is_open_violation")
    feats = property_features(publish(spark, cases, "keyed_violations"))
    return Features(publish(spark, feats.table, "property_features"), feats.reference_date)


#: What layers find a property by, and when its violations were.
PLACE_COLUMNS = ("property_key", "property_key_source", "violation_st", "violation_zip", "violdttm")


def places_from(spark: SparkSession, base_dir: str) -> Features:
    """Every property with its keys and address only, stored, for callers that link layers and need no other feature."""
    keyed = keyed_violations(spark, base_dir)
    cases = publish(spark, keyed.select(*[c for c in PLACE_COLUMNS if c in keyed.columns]), "violation_places")
    places = FE.property_features(cases, date_col=None).select(*[c for c in PLACE_COLUMNS if c in cases.columns and c != "violdttm"])
    return Features(publish(spark, places, "property_places"), FE.max_timestamp(cases, "violdttm"))


#: What linkage reads of a service request.
REQUEST_LINK_COLUMNS = (
    "case_enquiry_id", "case_id", "map_par_id", "loc_id", "address_zip_key", "service_request_open_date",
    "housing_related_request_flag", "_ord",
)


def linked_requests(raw: DataFrame) -> DataFrame:
    """Cleaned service requests with ``REQUEST_LINK_COLUMNS`` only."""
    clean = C.clean_service_requests(raw, dedupe=False)
    present = [c.lower() for c in raw.columns]
    ids = [c for c in ("case_enquiry_id", "case_id") if c in present]
    return D.dedupe_nullable_ids(clean.select(*[c for c in REQUEST_LINK_COLUMNS if c in clean.columns]), ids)


def clean_layer(spark: SparkSession, base_dir: str, name: str, *, one_per_address: bool = False) -> DataFrame | None:
    """A cleaned context layer, or None when the landed table is absent.

    Linkage looks addresses up by several keys and needs all their rows;
    ``one_per_address`` gives the address master as it is published. Requests
    for linkage have only what links and counts them, derived before repeated
    ids are dropped, so that no raw text is shuffled for that.
    """
    if not has_table(spark, base_dir, name):
        return None
    raw = load(spark, base_dir, name)
    cleaners = {
        "addresses": lambda d: C.clean_addresses(d, dedupe=one_per_address),
        "assessments": C.clean_assessments,
        "parcels": C.clean_parcels,
        "rental_history": C.clean_rental_history,
        "service_requests": C.clean_service_requests if one_per_address else linked_requests,
        "permits": C.clean_permits,
        "census_zip": C.census_indicators,
        "student_housing": C.clean_student_housing,
    }
    return cleaners[name](raw)


#: What layers find properties by; ids of one layer lead to the next.
LINK_KEYS = (
    "property_key", "address_zip_key", "address_only_key", "violation_zip",
    *[f"{layer}_{name}" for layer in ("sam", "assessment") for name in ("map_par_id", "loc_id", "gis_id", "pid")],
)
CONTEXT_LAYERS = ("addresses", "assessments", "parcels", "rental_history", "service_requests", "permits", "census_zip")


def layer_links(
    spark: SparkSession, keys: DataFrame, layers: dict[str, DataFrame | None], *, as_of: dt.datetime | None = None
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """What each given layer finds for each property of ``keys``, and how each layer was joined.

    Only ``LINK_KEYS`` go through the layers. What addresses and assessments find is
    stored, since other layers link by it.
    """
    links = {
        "addresses": lambda keys, layer: (L.link_addresses(keys, layer), "address_cascade"),
        "assessments": lambda keys, layer: (L.link_assessments(keys, layer), "identifier_then_address_cascade"),
        "parcels": lambda keys, layer: (L.link_parcels(keys, layer), "identifier_cascade"),
        "rental_history": L.link_rental_history,
        "service_requests": lambda keys, layer: (L.link_service_requests(keys, layer, as_of=as_of), "key_cascade"),
        "permits": lambda keys, layer: (L.link_permits(keys, layer, as_of=as_of), "key_cascade"),
        "census_zip": lambda keys, layer: (L.link_census(keys, layer), "zip_exact"),
    }
    keys = keys.select(*[c for c in LINK_KEYS if c in keys.columns])
    joins = dict.fromkeys(CONTEXT_LAYERS, "skipped")
    results = {}
    for name in CONTEXT_LAYERS:
        if layers.get(name) is None:
            continue
        found, joins[name] = links[name](keys, layers[name])
        if name in ("addresses", "assessments"):
            found = publish(spark, found, f"links_{name}")
        results[name] = found.drop(*[c for c in keys.columns if c != "property_key"])
        if name in ("addresses", "assessments"):
            keys = found.select(*[c for c in LINK_KEYS if c in found.columns])
    return results, joins


def link_layers(
    spark: SparkSession, feats: DataFrame, layers: dict[str, DataFrame | None], *, as_of: dt.datetime | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Stored features with the columns of each given layer, and how each layer was joined.

    The features meet what the layers find at the end, in joins on the property key
    that shuffle them once.
    """
    out = L.with_address_keys(feats)
    results, joins = layer_links(spark, out, layers, as_of=as_of)
    for found in results.values():
        out = out.join(found, "property_key", "left")
    return out, joins


#: Ids and address keys, by which layers are linked, and the landed order.
LAYER_KEYS = (
    "map_par_id", "loc_id", "gis_id", "pid", "address_zip_key", "address_only_key", "sam_address_zip_key",
    "sam_address_only_key", "_ord",
)


def _clean_layers(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame | None]:
    return {name: clean_layer(spark, base_dir, name) for name in names}


def layer_keys(layer: DataFrame | None, *more: str) -> DataFrame | None:
    """``layer`` with its ``LAYER_KEYS`` and the columns ``more``, for callers that need nothing else of it."""
    return layer if layer is None else layer.select(*[c for c in layer.columns if c in (*LAYER_KEYS, *more)])


def _presence(layer: DataFrame | None, columns) -> DataFrame | None:
    """``layer`` with a short mark in place of ``columns``, null where all of them are."""
    found = [c for c in columns if layer is not None and c in layer.columns]
    if not found:
        return layer
    return layer.withColumn(found[0], F.when(F.coalesce(*[F.col(c).cast("string") for c in found]).isNotNull(), "1")).drop(*found[1:])


def flag_layers(layers: dict[str, DataFrame | None]) -> dict[str, DataFrame | None]:
    """``layers`` with their keys and what tells that they hold values, which is all that coverage flags read."""
    roll = layer_keys(layers["assessments"], "owner_clean")
    if roll is not None and "owner_clean" in roll.columns:
        roll = roll.withColumn("owner_clean", F.substring("owner_clean", 1, 1))
    return layers | {
        "addresses": _presence(layers["addresses"], [c for c in L.ADDRESS_COLUMNS if c not in LAYER_KEYS]),
        "assessments": roll,
        "parcels": _presence(layers["parcels"], L.PARCEL_COLUMNS),
    }


def linked_layer(spark: SparkSession, base_dir: str, feats: Features, name: str, via: tuple[str, ...]) -> tuple[DataFrame, str]:
    """What the layer ``name`` finds for each property through the ids of the layers ``via``, and how it was joined."""
    layers = {v: layer_keys(clean_layer(spark, base_dir, v)) for v in via} | {name: clean_layer(spark, base_dir, name)}
    results, joins = layer_links(spark, L.with_address_keys(feats.table), layers, as_of=feats.reference_date)
    return results[name], joins[name]


def linked_addresses(spark: SparkSession, base_dir: str, feats: DataFrame) -> DataFrame:
    return link_layers(spark, feats, _clean_layers(spark, base_dir, ("addresses",)))[0]


def linked_assessments(spark: SparkSession, base_dir: str, feats: DataFrame) -> DataFrame:
    return link_layers(spark, feats, _clean_layers(spark, base_dir, ("addresses", "assessments")))[0]


def risk_table(spark: SparkSession, base_dir: str, feats: Features, layers: dict[str, DataFrame | None] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Features enriched with every present context layer, plus coverage flags.

    Returns the table and, per layer, how it was joined (``skipped`` when
    the layer is absent).
    """
    layers = layers if layers is not None else _clean_layers(spark, base_dir, CONTEXT_LAYERS)
    out, joins = link_layers(spark, feats.table, layers, as_of=feats.reference_date)
    return L.coverage_flags(out), joins


def zip_totals(feats: DataFrame) -> DataFrame:
    return L.zip_violation_totals(feats)


def select_cols(df: DataFrame, cols) -> DataFrame:
    """Project to ``cols`` in order; missing ones come out as NULL strings."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols])

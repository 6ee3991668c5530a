"""Column standardisation expressions.

Every function here takes and returns a ``Column`` built from native Spark
SQL functions, so the work stays inside whole-stage code generation and never
round-trips through Python. Jobs compose them with ``select``/``withColumns``.

Conventions shared by the text standardisers:

* ``std_text``, ``std_address``, ``std_zip``, ``std_id`` and ``std_owner``
  return ``''`` (not NULL) for missing input, so a blank is a value.
* Join keys built from them turn ``''`` back into NULL (see ``key_or_null``),
  so blanks never link to each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Street-type words rewritten to their short form, as whole words.
ADDRESS_ABBREVIATIONS: tuple[tuple[str, str], ...] = (
    ("avenue", "ave"),
    ("av", "ave"),
    ("street", "st"),
    ("road", "rd"),
    ("boulevard", "blvd"),
    ("drive", "dr"),
    ("place", "pl"),
    ("court", "ct"),
    ("terrace", "ter"),
)

# Trailing legal-entity words stripped from owner names.
OWNER_LEGAL_SUFFIXES: tuple[str, ...] = (
    "llc", "inc", "corp", "corporation", "co", "company", "lp", "l p", "llp", "trust", "trs",
)

# Text that CSV readers conventionally treat as a missing value.
MISSING_TOKENS: tuple[str, ...] = ("N/A", "NA", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A", "<NA>")

# Keyword vocabularies; a hit is a substring match on standardised text.
HOUSING_REQUEST_TERMS: tuple[str, ...] = (
    "abandoned", "building", "graffiti", "heat", "housing", "inspection", "maintenance",
    "occupancy", "rodent", "sanitation", "short term rental", "trash", "unsafe",
)
MAJOR_PERMIT_TERMS: tuple[str, ...] = (
    "addition", "alteration", "demolition", "foundation", "renovation", "structural",
)
OCCUPANCY_PERMIT_TERMS: tuple[str, ...] = (
    "certificate", "dwelling", "occupancy", "residential", "use change",
)
# Severity vocabularies; low-risk terms are checked first, then medium, then high.
LOW_SEVERITY_TERMS: tuple[str, ...] = (
    "administrative", "certificate", "code", "documentation", "inspection", "occupancy",
    "paperwork", "permit", "right of entry", "sign", "zoning",
)
MEDIUM_SEVERITY_TERMS: tuple[str, ...] = (
    "electrical", "habitable", "heat", "infest", "maintenance", "mold", "plumbing", "rodent",
    "sanitary", "sewage", "trash", "ventilation", "water",
)
HIGH_SEVERITY_TERMS: tuple[str, ...] = (
    "collapse", "danger", "emergency", "fire", "hazard", "life safety", "structural", "unsafe",
)
SEVERITY_LOW = "low risk (proxy)"
SEVERITY_MEDIUM = "medium risk (proxy)"
SEVERITY_HIGH = "high risk (proxy)"
SEVERITY_UNCATEGORIZED = "uncategorized"
SEVERITY_UNKNOWN = "unknown"
SEVERITY_ORDER: tuple[str, ...] = (
    SEVERITY_HIGH, SEVERITY_MEDIUM, SEVERITY_LOW, SEVERITY_UNCATEGORIZED, SEVERITY_UNKNOWN,
)

OPEN_STATUSES: tuple[str, ...] = ("open", "pending", "active")
CLOSED_STATUSES: tuple[str, ...] = ("closed", "resolved")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_text(col: Column | str) -> Column:
    """Cast to string; whole doubles print without exponent or ``.0`` loss."""
    return _c(col).cast("string")


def strip_ws(col: Column | str) -> Column:
    """Trim all leading/trailing whitespace (tabs and newlines too)."""
    return F.btrim(_c(col), F.lit(" \t\n\x0b\f\r"))


def null_if_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL for blank text or a conventional missing-value token."""
    s = strip_ws(as_text(col))
    return F.when((s == "") | s.isin(list(tokens)), F.lit(None).cast("string")).otherwise(_c(col).cast("string"))


def std_text(col: Column | str) -> Column:
    """Lower-case; each run outside a-z0-9 becomes one space; trimmed; NULL gives ''."""
    s = F.lower(as_text(col))
    s = F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))
    return F.coalesce(s, F.lit(""))


def abbreviate_street_words(std: Column) -> Column:
    """Rewrite street-type words of already standardised text to short forms.

    Standardised text is words of ``a-z0-9`` separated by single spaces. With
    two spaces between words, each has its own on both sides, so plain text
    replacement finds whole words, also equal ones in a row. No short form is
    itself rewritten, so the order of the rules doesn't matter.
    """
    words = F.concat(F.lit(" "), F.replace(std, F.lit(" "), F.lit("  ")), F.lit(" "))
    for word, short in ADDRESS_ABBREVIATIONS:
        words = F.replace(words, F.lit(f" {word} "), F.lit(f" {short} "))
    return F.trim(F.replace(words, F.lit("  "), F.lit(" ")))


def std_address(col: Column | str) -> Column:
    """``std_text`` plus whole-word street-type abbreviations."""
    return abbreviate_street_words(std_text(col))


def std_zip(col: Column | str) -> Column:
    """Five-digit, zero-padded ZIP text; '' when the value has no digit.

    Trims, drops a ``.0`` tail from all-digit text (``2118.0``), removes the
    remaining non-digits (``02118-1234`` gives ``021181234``) and keeps the
    first five digits, left-padded with zeros.
    """
    s = strip_ws(as_text(col))
    s = F.regexp_replace(s, r"^(\d+)\.0$", "$1")
    digits = F.regexp_replace(s, r"[^0-9]", "")
    return F.when(F.coalesce(digits, F.lit("")) == "", F.lit("")).otherwise(
        F.lpad(F.substring(digits, 1, 5), 5, "0")
    )


def std_id(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Identifier text: whole numbers without ``.0``; otherwise lower-case alphanumerics.

    Leading zeros of text identifiers survive (``0100001234``). Numeric input
    is printed through ``bigint`` when whole, so ``303807000.0`` gives
    ``303807000`` rather than ``3.03807E8``.
    """
    c = _c(col)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = c.isNotNull() & ~F.isnan(c.cast("double")) & (c == F.floor(c))
        txt = F.when(whole, F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    else:
        txt = as_text(c)
    txt = strip_ws(txt)
    whole_text = F.regexp_extract(txt, r"^(\d+)\.0+$", 1)
    cleaned = F.regexp_replace(F.lower(txt), "[^a-z0-9]", "")
    return F.coalesce(F.when(whole_text != "", whole_text).otherwise(cleaned), F.lit(""))


def std_id_of(df, name: str) -> Column:
    """``std_id`` of a DataFrame column, honouring its data type."""
    return std_id(F.col(name), df.schema[name].dataType)


def id_join_key(col: Column | str) -> Column:
    """Identifier join key: blank gives NULL; all-digit ids lose leading zeros."""
    c = _c(col)
    stripped = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    return F.when((c.isNull()) | (c == ""), F.lit(None).cast("string")).when(
        c.rlike(r"^[0-9]+$"), stripped
    ).otherwise(c)


def std_owner(col: Column | str, suffixes: Sequence[str] = OWNER_LEGAL_SUFFIXES) -> Column:
    """``std_text`` then strip any trailing run of legal-entity words."""
    words = "|".join(suffixes)
    pattern = rf"(?:^| )(?:(?:{words})(?: |$))+$"
    return F.trim(F.regexp_replace(std_text(col), pattern, ""))


def std_street_number(col: Column | str) -> Column:
    """Street number with a ``.0`` tail removed (``195.0`` gives ``195``)."""
    return F.regexp_replace(strip_ws(as_text(col)), r"^(\d+)\.0$", "$1")


def assemble_address(
    parts: Sequence[Column | str],
    *,
    missing_tokens: Iterable[str] | None = MISSING_TOKENS,
) -> Column:
    """Join address parts with single spaces, skipping NULL and blank parts.

    The first part is treated as a street number (``12.0`` becomes ``12``).
    Parts equal to a missing-value token are skipped too unless
    ``missing_tokens`` is None. Case is kept. NULL when no part remains.
    Each part is referenced once per test, so the expression stays linear
    in the number of parts.
    """
    skip = [""] + list(missing_tokens or ())
    cleaned = []
    for i, p in enumerate(parts):
        v = std_street_number(p) if i == 0 else strip_ws(as_text(p))
        cleaned.append(F.when(~v.isin(skip), v))
    joined = F.regexp_replace(F.concat_ws(" ", *cleaned), r"\s+", " ")
    return F.nullif(joined, F.lit(""))


def key_or_null(col: Column) -> Column:
    """NULL for an empty key, so blanks never join."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def address_zip_key(address_std: Column, zip_std: Column) -> Column:
    """``address|zip``; the bar dropped when a side is empty; '' when both are."""
    return F.concat_ws("|", key_or_null(address_std), key_or_null(zip_std))


def keyword_flag(text: Column, terms: Sequence[str]) -> Column:
    """1 when standardised ``text`` contains any term as a substring, else 0."""
    pattern = "|".join(t.replace(" ", " ") for t in terms)
    return F.when(std_text(text).rlike(pattern), F.lit(1)).otherwise(F.lit(0)).cast("int")


def joined_text(cols: Sequence[Column | str]) -> Column:
    """Available text columns joined with spaces (NULLs skipped)."""
    return F.concat_ws(" ", *[as_text(c) for c in cols])


def classify_severity(description: Column | str) -> Column:
    """Severity proxy from type text; low beats medium beats high."""
    txt = F.lower(as_text(description))

    def hit(terms: Sequence[str]) -> Column:
        return txt.rlike("|".join(terms))

    return (
        F.when(txt.isNull(), F.lit(SEVERITY_UNCATEGORIZED))
        .when(hit(LOW_SEVERITY_TERMS), F.lit(SEVERITY_LOW))
        .when(hit(MEDIUM_SEVERITY_TERMS), F.lit(SEVERITY_MEDIUM))
        .when(hit(HIGH_SEVERITY_TERMS), F.lit(SEVERITY_HIGH))
        .otherwise(F.lit(SEVERITY_UNCATEGORIZED))
    )


def std_status(col: Column | str) -> Column:
    """Trimmed, lower-cased status; NULL becomes 'unknown', '' stays ''."""
    return F.coalesce(F.lower(strip_ws(as_text(col))), F.lit("unknown"))


def std_year(col: Column | str) -> Column:
    """All digits of the value joined, first four, as int; NULL if fewer than four."""
    digits = F.regexp_replace(as_text(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= 4, F.substring(digits, 1, 4).cast("int"))


# ---------------------------------------------------------------- timestamps

def _ntz_from_instant(ts: Column) -> Column:
    """Wall-clock UTC time of an instant as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def millis_to_ntz(millis: Column) -> Column:
    """Epoch milliseconds (UTC) to ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", millis.cast("bigint"), F.expr(_EPOCH_NTZ))


# Extra text layouts tried after ISO-8601; zone-free text is read as UTC wall time.
EXTRA_FORMATS: tuple[str, ...] = ("MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy")
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_timestamp(
    col: Column | str,
    dtype: T.DataType | None = None,
    *,
    extra_formats: Sequence[str] = EXTRA_FORMATS,
) -> Column:
    """Lenient parse to ``timestamp_ntz`` (UTC wall time); bad values give NULL.

    Timestamp input passes through. ISO-8601 text is cast directly; text
    with a zone suffix (``Z``, ``+00``, ``-05:00``) is converted to UTC;
    other layouts in ``extra_formats`` are tried last. The expression stays
    small so it compiles into whole-stage code.
    """
    c = _c(col)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return _ntz_from_instant(c)
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp_ntz")
    s = strip_ws(as_text(c))
    zoned = _ntz_from_instant(s.try_cast("timestamp"))
    iso = F.when(s.rlike(_ZONE_SUFFIX), zoned).otherwise(s.try_cast("timestamp_ntz"))
    return F.coalesce(iso, *[_naive_parse(s, f) for f in extra_formats])


def _naive_parse(s: Column, fmt: str) -> Column:
    # Parse wall-clock text as if it were UTC, independent of the session zone.
    with_zone = F.concat(s, F.lit(" +0000"))
    return _ntz_from_instant(F.try_to_timestamp(with_zone, F.lit(fmt + " Z")))


def parse_epoch_or_text(
    col: Column | str,
    dtype: T.DataType | None = None,
    *,
    text_formats: Sequence[str] = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"),
    min_year: int = 1900,
    max_year: int = 2100,
) -> Column:
    """Permit-style dates: all-digit values are epoch milliseconds, others text.

    Results outside ``[min_year, max_year]`` are NULL.
    """
    c = _c(col)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.DecimalType)):
        ts = millis_to_ntz(F.floor(c.cast("double")).cast("bigint"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        ts = parse_timestamp(c, dtype)
    else:
        s = strip_ws(as_text(c))
        digits = s.rlike(r"^[0-9]+$") & (F.length(s) <= 15)
        from_text = F.coalesce(*[_naive_parse(s, f) for f in text_formats])
        ts = F.when(digits, millis_to_ntz(s.try_cast("bigint"))).otherwise(from_text)
    yr = F.year(ts)
    return F.when((yr >= min_year) & (yr <= max_year), ts)


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days of elapsed time from ``start`` to ``end``, floored."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even after scaling (as numpy and pandas round)."""
    scale = float(10 ** digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL for a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))

"""Report-service query pages, decoded into rows.

A report service answers a table query with pages of compressed rows. Each
page is one JSON document::

    {"results": [{"result": {"data": {
        "descriptor": {"Select": [{"Value": "G0", "Name": "entity.column", "Format": ...}, ...]},
        "dsr": {"DS": [{"PH": [{"DM0": [row, row, ...]}],
                        "ValueDicts": {"D0": ["text", ...], ...}}]}}}}]}

and each row is ``{"S": [column specs], "C": [values], "R": mask, "Ø": mask}``:

* ``S`` (usually only on the first row) gives, per column position, the
  descriptor key ``N``, a type code ``T`` and an optional dictionary ``DN``.
* For column ``i``: bit ``i`` of ``R`` repeats the previous row's value;
  otherwise bit ``i`` of ``Ø`` makes it NULL; otherwise the value is the next
  item of ``C``. The item for column ``i`` is therefore ``C[i - k]`` where
  ``k`` counts the lower columns that were repeated or NULL.
* An integer item of a column with a dictionary, inside its range, indexes
  that dictionary. Type 7 items are epoch milliseconds: shown as a UTC date
  (``yyyy-MM-dd``) when the descriptor format is ``MM/dd/yyyy``, else as a
  UTC ISO timestamp ending in ``Z``.
* Repeat state starts afresh on every page.

The decoder is a Spark plan: pages are parsed as variants, and the rows' own
values are looked up where their page is read, with C indices computed by
``bit_count``. So a page's dictionaries serve all its rows and are not shuffled.
Then rows are exploded with their position, and repeats are resolved by
carrying the last non-repeated value forward with ``last(struct(value),
ignorenulls)`` over a window partitioned by page (the struct lets a NULL be
repeated). A page is bounded by the service's page size, so every window
partition is small and pages spread over tasks.
Values come out as text, named by the descriptor with the entity prefix cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Column type code of date-time values (epoch milliseconds).
DATETIME_TYPE = 7
# Descriptor format under which date-time values are shown as dates only.
DATE_ONLY_FORMAT = "MM/dd/yyyy"

_SPEC = "array<struct<N:string,T:int,DN:string>>"
_SELECT = "array<struct<Value:string,Name:string,Format:string>>"

#: Columns that one long of a page's repeat or null mask covers.
MASK_BITS = 63

def _pages(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    reader = spark.read.option("wholetext", True) if multi_line else spark.read
    raw = reader.text(path)
    data = F.expr("variant_get(parse_json(value), '$.results[0].result.data', 'variant')")
    return raw.select(F.monotonically_increasing_id().alias("page"), data.alias("d")).select(
        "page",
        F.expr(f"variant_get(d, '$.descriptor.Select', '{_SELECT}')").alias("select"),
        F.expr("map_values(variant_get(d, '$.dsr.DS[0].PH[0]', 'map<string, array<variant>>'))[0]").alias("rows"),
        F.expr("try_variant_get(d, '$.dsr.DS[0].ValueDicts', 'map<string, array<variant>>')").alias("dicts"),
    )


def _display(raw: Column, spec: Column, header: Column, dicts: Column) -> Column:
    """Text shown for one C item: dictionary lookup, then date-time rendering."""
    is_int = F.call_function("schema_of_variant", raw).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    as_long = F.call_function("try_variant_get", raw, F.lit("$"), F.lit("bigint"))
    values = dicts[spec["DN"]]
    in_dict = spec["DN"].isNotNull() & values.isNotNull() & is_int & (as_long >= 0) & (as_long < F.size(values))
    looked_up = F.when(in_dict, F.element_at(values, (as_long + 1).cast("int"))).otherwise(raw)
    text = F.call_function("variant_get", looked_up, F.lit("$"), F.lit("string"))
    millis = F.call_function("try_variant_get", looked_up, F.lit("$"), F.lit("bigint"))
    is_number = F.call_function("schema_of_variant", looked_up).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    # Wall-clock UTC time of the instant, independent of the session time zone.
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(millis / F.lit(1000)).cast("decimal(18,6)")
    )
    fraction = F.when(millis % 1000 != 0, F.date_format(utc, ".SSSSSS")).otherwise(F.lit(""))
    shown = F.when(
        header["Format"] == DATE_ONLY_FORMAT, F.date_format(utc, "yyyy-MM-dd")
    ).otherwise(F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z")))
    return F.when((spec["T"] == DATETIME_TYPE) & is_number & millis.isNotNull(), shown).otherwise(text)


def _strip_entity(name: Column) -> Column:
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(name)


def read_report_pages(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Decode report-service pages under ``path`` into one text row per data row.

    Pages are one JSON document per line (or per file with ``multi_line``).
    Column names are probed from the pages' descriptors (one small
    aggregate); values of a column a page lacks are NULL.
    """
    pages = _pages(spark, path, multi_line)
    names_probe = pages.select(F.posexplode("select.Name").alias("at", "n")).select("at", _strip_entity(F.col("n")).alias("n"))
    names = [r["n"] for r in names_probe.groupBy("n").agg(F.min("at").alias("at")).orderBy("at", "n").collect()]
    width_row = pages.agg(F.max(F.size("select")).alias("w")).first()
    width = int(width_row["w"] or 0) if width_row else 0
    if not names or width <= 0:
        raise ValueError(f"no report pages with a column descriptor under {path}")
    if width > 2 * MASK_BITS:
        raise ValueError(f"report pages with more than {2 * MASK_BITS} columns are not supported: {width}")

    def get(row: Column, path: str, kind: str) -> Column:
        return F.call_function("try_variant_get", row, F.lit(path), F.lit(kind))

    def words(mask: Column) -> Column:
        """A mask as two longs: it has a bit per column, so wide pages need both."""
        size = F.lit(str(1 << MASK_BITS)).cast("decimal(38,0)")
        return F.array((mask % size).cast("bigint"), F.call_function("div", mask, size))

    none = F.lit(0).cast("decimal(38,0)")
    decoded = pages.select(
        "page", "dicts",
        F.map_from_entries(F.transform("select", lambda s: F.struct(s["Value"], F.struct(s["Name"], s["Format"])))).alias("headers"),
        F.transform("rows", lambda r: F.struct(
            get(r, "$.S", _SPEC).alias("s"),
            get(r, "$.C", "array<variant>").alias("c"),
            F.coalesce(get(r, "$.R", "decimal(38,0)"), none).alias("rep"),
            F.coalesce(get(r, "$['Ø']", "decimal(38,0)"), none).alias("nul"),
        )).alias("rows"),
    ).withColumn(
        "given", F.filter(F.transform("rows", lambda r, pos: F.struct(pos.alias("pos"), r["s"].alias("s"))), lambda g: g["s"].isNotNull())
    ).withColumn(
        # Column specs hold until a later row gives others.
        "rows", F.transform("rows", lambda r, pos: F.struct(
            r["c"].alias("c"), words(r["rep"]).alias("rep"), words(r["nul"]).alias("nul"),
            F.try_element_at(F.filter("given", lambda g: g["pos"] <= pos), F.lit(-1))["s"].alias("specs"),
        ))
    )
    known = F.array(*[F.lit(n) for n in names])

    def cell(row: Column, i: Column) -> Column:
        """Column ``i`` of a row: its own value (NULL when repeated) and the place of its name in ``names``."""
        spec = F.get(row["specs"], i)
        header = F.col("headers")[spec["N"]]
        word, bit = F.floor(i / MASK_BITS).cast("int"), i % MASK_BITS
        absent = [row["rep"][w].bitwiseOR(row["nul"][w]) for w in (0, 1)]
        lower = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) - 1
        before = F.when(word == 0, F.bit_count(absent[0].bitwiseAND(lower))).otherwise(
            F.bit_count(absent[0]) + F.bit_count(absent[1].bitwiseAND(lower))
        )
        raw = F.get(row["c"], i - before)
        repeated = F.call_function("shiftright", F.get(row["rep"], word), bit).bitwiseAND(1) == 1
        is_null = F.call_function("shiftright", F.get(row["nul"], word), bit).bitwiseAND(1) == 1
        value = F.when(is_null | raw.isNull(), F.lit(None).cast("string")).otherwise(
            _display(raw, spec, header, F.col("dicts"))
        )
        return F.struct(
            F.when(~repeated, F.struct(value.alias("v"))).alias("own"),
            F.array_position(known, _strip_entity(header["Name"])).alias("name"),
        )

    positions = F.sequence(F.lit(0), F.lit(width - 1))
    rows = decoded.select(
        "page", F.posexplode(F.transform("rows", lambda r: F.transform(positions, lambda i: cell(r, i)))).alias("pos", "cells")
    )
    by_page = Window.partitionBy("page").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [F.last(F.col("cells")[i]["own"], ignorenulls=True).over(by_page)["v"].alias(f"_v{i}") for i in range(width)]
    rows = rows.select("cells", *filled)
    entries = F.filter(
        F.array(*[F.struct(F.col("cells")[i]["name"].alias("k"), F.col(f"_v{i}").alias("v")) for i in range(width)]),
        lambda e: e["k"].isNotNull(),
    )
    by_name = rows.select(F.map_from_entries(entries).alias("m"))
    return by_name.select(*[F.col("m")[F.lit(at).cast("bigint")].alias(n) for at, n in enumerate(names, start=1)])


def export_completeness(pages: DataFrame) -> DataFrame:
    """For each export, whether all its pages and rows have landed.

    ``pages`` has ``export_id``, ``page_number`` from 1 and ``response``. A page says
    how many rows it should have, and the last one that the data ends there. An
    export is complete when its pages are numbered without a gap up to such a last
    page and each has its rows. A page that landed twice counts once.
    """
    data = F.call_function("try_variant_get", F.try_parse_json("response"), F.lit("$.results[0].result.data"), F.lit("variant"))
    get = lambda path, kind: F.call_function("try_variant_get", F.col("data"), F.lit(path), F.lit(kind))
    read = pages.select("export_id", "page_number", data.alias("data")).select(
        "export_id", "page_number",
        F.aggregate(
            get("$.metrics.Events", "array<struct<Metrics:struct<RowCount:bigint>>>"), F.lit(None).cast("bigint"),
            lambda found, event: F.coalesce(found, event.Metrics.RowCount),
        ).alias("expected"),
        F.greatest(F.size(get("$.dsr.DS[0].PH[0].DM0", "array<variant>")), F.lit(0)).cast("bigint").alias("landed"),
        F.coalesce(get("$.dsr.DS[0].IC", "boolean"), F.lit(False)).alias("last"),
    )
    once = read.groupBy("export_id", "page_number").agg(F.max("expected").alias("expected"), F.max("landed").alias("landed"), F.max("last").alias("last"))
    exports = once.groupBy("export_id").agg(
        F.count("*").alias("pages"),
        F.max("page_number").alias("last_page"),
        F.sum("expected").alias("expected_rows"),
        F.sum("landed").alias("landed_rows"),
        F.count_if(~F.col("expected").eqNullSafe(F.col("landed"))).alias("broken_pages"),
        F.max(F.when(F.col("last"), F.col("page_number"))).alias("ends_at"),
    )
    whole = (F.col("pages") == F.col("last_page")) & F.col("ends_at").eqNullSafe(F.col("last_page")) & (F.col("broken_pages") == 0)
    return exports.select("export_id", "pages", "last_page", "expected_rows", "landed_rows", "broken_pages", F.coalesce(whole, F.lit(False)).alias("complete"))


def require_complete(pages: DataFrame) -> None:
    """Raise if an export lacks a page or rows."""
    broken = export_completeness(pages).where("not complete").select("export_id").limit(5).collect()
    if broken:
        raise ValueError(f"incomplete report exports, such as {[r['export_id'] for r in broken]}")

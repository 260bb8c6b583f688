"""One employee record from feeds that are written differently.

Each feed names its fields: CSV files in a header line, JSON objects in every line.
Values are bound to columns by that name, so feeds may order or leave out columns
as they like. Lines that do not fit the record are kept as text beside it, dropped,
or stop the load.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.text import strip_space
from eddy.sources.files import EMPLOYEE_SCHEMA, landed_lines

MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
LOOSE = {
    "allowComments": "true", "allowUnquotedFieldNames": "true", "allowSingleQuotes": "true",
    "allowNumericLeadingZeros": "true", "allowBackslashEscapingAnyCharacter": "true",
}
#: Kinds of JSON values that fit a column.
FITTING = {"bigint": "BIGINT", "double": "BIGINT|DOUBLE|DECIMAL.*", "string": "STRING"}


@dataclass(frozen=True)
class CsvDialect:
    """How a CSV feed separates and quotes fields, and which texts mean null."""

    separator: str = ","
    quote: str = '"'
    nulls: tuple[str, ...] = ("", "NA")


def _columns(schema: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in T.StructType.fromDDL(schema)]


def _record(lines: DataFrame, values: dict[str, Column], broken: Column) -> DataFrame:
    """The values of good lines, or the text of a broken one."""
    marked = lines.withColumns({f"_v{i}": v for i, v in enumerate(values.values())} | {"_broken": F.coalesce(broken, F.lit(True))})
    good = [F.when(~F.col("_broken"), F.col(f"_v{i}")).alias(name) for i, name in enumerate(values)]
    return marked.select("file_path", "line_no", *good, F.when(F.col("_broken"), F.col("line")).alias("corrupt_record"))


def bind_csv(lines: DataFrame, schema: str = EMPLOYEE_SCHEMA, dialect: CsvDialect = CsvDialect(), dates: tuple[str, ...] = ("hiredate",)) -> DataFrame:
    """Data lines of CSV files, bound to ``schema`` by the names in each file's first line.

    A line is broken if it has another number of fields than the header, or a value
    that is no number or, in a column of ``dates``, no ``yyyy-M-d`` calendar date.
    """
    sep, quote = re.escape(dialect.separator), re.escape(dialect.quote)
    count = F.size(F.split(F.regexp_replace("line", f"{quote}[^{quote}]*{quote}", ""), sep, -1))
    header = F.col("line_no") == 1
    width = lines.where(header).agg(F.max(count)).first()[0] or 1
    raw = F.from_csv("line", ", ".join(f"f{i} string" for i in range(width)), {"sep": dialect.separator, "quote": dialect.quote})
    fields = lines.withColumns({"_count": count, "_raw": raw}).withColumn("_fields", F.array(*[F.col(f"_raw.f{i}") for i in range(width)]))
    names = fields.where(header).select("file_path", F.slice("_fields", F.lit(1), F.col("_count")).alias("_names"))
    rows = fields.where(~header).join(names, "file_path")
    values, broken = {}, F.col("_count") != F.size("_names")
    for name, kind in _columns(schema):
        at = F.array_position("_names", F.lit(name)).cast("int")
        text = F.when(at > 0, F.get("_fields", at - 1))
        text = F.when(~text.isin(*dialect.nulls), text)
        values[name] = text if kind == "string" else text.try_cast(kind)
        valid = F.try_to_date(text, "yyyy-M-d") if name in dates else values[name]
        broken = broken | (text.isNotNull() & valid.isNull())
    return _record(rows, values, broken)


def bind_json(lines: DataFrame, schema: str = EMPLOYEE_SCHEMA, loose: bool = False) -> DataFrame:
    """Lines of one JSON object each, bound to ``schema`` by field name.

    A line is broken if it is not exactly one complete object or if a value is of
    another kind than its column. ``loose`` allows comments, bare and single-quoted
    names and single-quoted strings; lines that start with ``//`` are left out.
    """
    if loose:
        lines = lines.where(~strip_space("line").startswith("//"))
    options = LOOSE if loose else {}
    # Text after the object shows in brackets or in braces: it makes the list longer or invalid.
    listed = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<variant>", options)
    field = F.from_json(F.concat(F.lit('{"r":'), "line", F.lit("}")), "r variant", options)
    rows = lines.withColumns({"_list": listed, "_field": field}).withColumn("_object", F.get("_list", F.lit(0)))
    whole = (F.size("_list") == 1) & F.col("_field.r").isNotNull() & F.schema_of_variant("_object").startswith("OBJECT")
    values, fits = {}, whole
    for name, kind in _columns(schema):
        path = f"$.{name}"
        found = F.schema_of_variant(F.try_variant_get("_object", path, "variant"))
        values[name] = F.try_variant_get("_object", path, kind)
        fits = fits & (found.isNull() | (found == "VOID") | (found.rlike(f"^({FITTING[kind]})$") & values[name].isNotNull()))
    return _record(rows, values, ~F.coalesce(fits, F.lit(False)))


def load_employees(
    spark: SparkSession, csv: str | None = None, json: str | None = None, loose_json: str | None = None,
    schema: str = EMPLOYEE_SCHEMA, dialect: CsvDialect = CsvDialect(), mode: str = "PERMISSIVE",
) -> DataFrame:
    """All lines of the feeds in the given folders as one record, with ``file_path``,
    ``line_no`` and ``corrupt_record``.

    ``PERMISSIVE`` keeps a broken line as its text with null columns,
    ``DROPMALFORMED`` returns only good lines, and ``FAILFAST`` fails when a broken
    line is read.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    feeds = []
    if csv:
        feeds.append(bind_csv(landed_lines(spark, csv), schema, dialect))
    if json:
        feeds.append(bind_json(landed_lines(spark, json), schema))
    if loose_json:
        feeds.append(bind_json(landed_lines(spark, loose_json), schema, loose=True))
    if not feeds:
        raise ValueError("name at least one folder")
    rows = feeds[0]
    for feed in feeds[1:]:
        rows = rows.unionByName(feed)
    good = F.col("corrupt_record").isNull()
    if mode == "DROPMALFORMED":
        return rows.where(good)
    if mode == "FAILFAST":
        where = F.concat(F.lit("broken line "), "line_no", F.lit(" in "), "file_path")
        return rows.where(F.when(good, True).otherwise(F.raise_error(where).cast("boolean")))
    return rows

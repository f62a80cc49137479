"""Customer and purchase files delivered as CSV.

A delivery is one file, or a folder of files, per table: UTF-8, comma-separated, with a
header line and dates as yyyy-MM-dd.  Text comes back character by character.  Fields with
commas, quotes or line breaks are quoted, and a quote inside is doubled.  An empty field is
null; a quoted empty field is an empty text.  Lines may end in LF or CR LF; in the second
case a CR LF inside quotes comes back as LF.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnscope.sources import tables

#: Holds a line that doesn't fit the schema, as delivered.
UNREADABLE = "unreadable_line"

OPTIONS = {
    "header": True,
    "enforceSchema": False,  # the header must name the declared columns, in order
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # No field reads like this, so only empty fields are null and quoted empty ones stay texts.
    "nullValue": "\0null\0",
    "columnNameOfCorruptRecord": UNREADABLE,
}


def files_with_line_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The delivered files without and with line breaks inside quotes.

    A line break inside quotes leaves a line with an odd number of quotes.
    """
    lines = spark.read.text(path)
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1
    broken = {r.file for r in lines.where(odd).select(F.input_file_name().alias("file")).distinct().collect()}
    paths = {f: re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in lines.inputFiles()}  # read as names, not as patterns
    return [p for f, p in paths.items() if f not in broken], [p for f, p in paths.items() if f in broken]


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A delivered table with its declared schema and ``unreadable_line``.

    A missing path, a folder without files and a header that names other columns are errors.
    Files without line breaks inside quotes are split over tasks; each other file is read by
    one task, because only its beginning tells which line breaks end a row.
    """
    whole, broken = files_with_line_breaks(spark, path)
    if not whole and not broken:
        raise FileNotFoundError(f"no delivered files at {path}")
    reader = spark.read.schema(StructType([*schema.fields, StructField(UNREADABLE, StringType())])).options(**OPTIONS)
    parts = [reader.option("multiLine", at_once).csv(files) for files, at_once in ((whole, False), (broken, True)) if files]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def load_purchases(spark: SparkSession, path: str) -> tables.PurchaseLoad:
    """Valid purchases of a delivery, and every other line with the reason it was kept out.

    Write or cache the quarantine before counting it: Spark doesn't count unreadable lines
    straight from a file.
    """
    raw = read_delivery(spark, path, tables.PURCHASES_SCHEMA)
    load = tables.load_purchases(raw.where(F.col(UNREADABLE).isNull()))
    unreadable = raw.where(F.col(UNREADABLE).isNotNull()).withColumn("reason", F.lit(UNREADABLE))
    return tables.PurchaseLoad(load.valid, load.quarantine.unionByName(unreadable))


def load_shoppers(spark: SparkSession, path: str) -> tables.ShopperLoad:
    """The customer master of a delivery; lines that can't be read join the quarantine."""
    raw = read_delivery(spark, path, tables.SHOPPERS_SCHEMA)
    load = tables.load_shoppers(raw.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE))
    unreadable = raw.where(F.col(UNREADABLE).isNotNull()).withColumn("reason", F.lit(UNREADABLE))
    return tables.ShopperLoad(load.master, load.quarantine.unionByName(unreadable, allowMissingColumns=True), load.conflicts)

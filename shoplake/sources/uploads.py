"""Reading folders of CSV uploads whose headers differ.

Exports of one entity do not always list the same columns in the same
order.  A plain multi-file CSV read assigns values by position and silently
swaps them.  ``read_csv_uploads`` instead reads every file without a header,
picks each file's own header row out in Spark (the first row read from the
file), and maps every value to the column its file's header names.  A column
a file lacks becomes null.  All values are read as text and only then cast to
the entity's declared types, so phone and card texts keep leading zeros.

Files are read with ``multiLine`` so quoted values may hold line breaks;
each file is then one read task, which is also what makes "first row read"
the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import Entity

# CSV dialect of the uploads: RFC 4180 quoting with quotes doubled inside
# values, padding kept, a missing field is null and a quoted "" is empty text.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Only an absent field is null, so no text stands for null.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def _widest_line(spark: SparkSession, folder: str, glob: str) -> int:
    """Most fields in any line, quoted text aside: no header has more."""
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(folder)
    bare = F.regexp_replace("value", '"[^"]*"', "")
    commas = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit("")))
    return (lines.agg(F.max(commas)).first()[0] or 0) + 1


def read_csv_uploads(spark: SparkSession, folder: str, spec: Entity, glob: str = "*.csv") -> DataFrame:
    """Every CSV file in ``folder`` merged by column name into ``spec``'s schema."""
    width = _widest_line(spark, folder, glob)
    raw_schema = ", ".join(f"c{i} string" for i in range(width))
    reader = spark.read.options(**CSV_OPTIONS).option("header", "false").option(
        "pathGlobFilter", glob).option("recursiveFileLookup", "true")
    raw = (reader.schema(raw_schema).csv(folder)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.monotonically_increasing_id().alias("_pos")))
    values = [F.col(f"c{i}") for i in range(width)]
    headers = (raw.groupBy("_file")
               .agg(F.min_by(F.struct(*[v.alias(f"h{i}") for i, v in enumerate(values)]),
                             F.col("_pos")).alias("_h"),
                    F.min("_pos").alias("_hpos")))
    rows = raw.join(headers, "_file").where(F.col("_pos") != F.col("_hpos"))
    named = []
    for name, _ in spec.columns:
        picks = [F.when(F.lower(F.trim(F.col(f"_h.h{i}"))) == name.lower(), F.col(f"c{i}"))
                 for i in range(width)]
        present = F.lit(False)
        for i in range(width):
            present = present | F.coalesce(F.lower(F.trim(F.col(f"_h.h{i}"))) == name.lower(),
                                           F.lit(False))
        named.append(F.when(present, F.coalesce(*picks)).alias(name))
    text = rows.select(*named, F.col("_file").alias("source_file"))
    return _cast_text(text, spec)


def _cast_text(text: DataFrame, spec: Entity) -> DataFrame:
    """Cast text columns to the declared types; a value that does not parse is null."""
    cols = []
    for name, typ in spec.columns:
        c = F.col(name)
        if typ == "string":
            cols.append(c.alias(name))
        elif typ in ("bigint", "int"):
            # Integers pass through a decimal so "7.0" types as 7 while "7.9" and "x" are null.
            number = c.try_cast("decimal(38,10)")
            cols.append(F.when(number % 1 == 0, number.try_cast(typ)).alias(name))
        else:
            cols.append(c.try_cast(typ).alias(name))
    return text.select(*cols, "source_file")

"""Dated CSV snapshots of cleaned postings.

A snapshot is a folder ``<root>/<yyyyMMdd>/`` of CSV part files, each with a
header row whose first name carries a UTF-8 byte-order mark, as spreadsheet
tools expect.  ``skills`` is written as list text (``['Python', 'SQL']``).
NULL is written as an empty field and '' as a quoted empty field, and the
reader keeps the two apart, so a snapshot reads back to exactly the rows
written, embedded newlines, quotes and non-ASCII text included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.schemas import CLEAN_POSTING

BOM = "\ufeff"
# Written for NULL on no field; reading with it makes only unquoted empty
# fields NULL while quoted empty fields stay ''.
_NO_NULL_MARKER = "\u0000null\u0000"


def snapshot_path(root: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/{as_of:%Y%m%d}"


def skills_text(skills) -> F.Column:
    """``['A', 'B']`` list text of a string array; ``[]`` when empty."""
    quoted = F.transform(skills, lambda s: F.concat(F.lit("'"), s, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def decode_skills(text) -> F.Column:
    """Array from list text; a value not starting with '[' gives an empty array."""
    parsed = F.from_json(text, T.ArrayType(T.StringType()), {"allowSingleQuotes": "true"})
    return F.when(text.startswith("["), F.coalesce(parsed, F.array().cast("array<string>"))) \
        .otherwise(F.array().cast("array<string>"))


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as UTF-8 CSV with a header, text unchanged; returns the rows written."""
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8").csv(path))
    return written.get["rows"]


def cleaned_csv_sink(clean: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Write the snapshot for ``as_of`` (a same-day rerun replaces it) and
    return ``snapshot_date, rows``."""
    path = snapshot_path(root, as_of)
    cols = []
    for i, field in enumerate(CLEAN_POSTING.fields):
        value = skills_text(F.col(field.name)) if field.name == "skills" else F.col(field.name)
        name = BOM + field.name if i == 0 else field.name
        cols.append(value.cast("string").alias(name))
    rows = write_counted(clean.select(*cols), path)
    return clean.sparkSession.createDataFrame(
        [(as_of, rows)], "snapshot_date date, rows bigint")


def cleaned_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot folder with the declared clean-posting schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in CLEAN_POSTING.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("escape", '"')
           .option("multiLine", True).option("nullValue", _NO_NULL_MARKER)
           .option("encoding", "UTF-8").csv(path))
    cols = []
    for field in CLEAN_POSTING.fields:
        if field.name == "skills":
            cols.append(decode_skills(F.col("skills")).alias("skills"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)

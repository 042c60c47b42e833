"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and values such as row numbers stay fixed once written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import new_work_dir


_MADE: list[list[str]] = []


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """Lists the tables that :func:`stored` writes meanwhile."""
    _MADE.append(made := [])
    try:
        yield made
    finally:
        _MADE.remove(made)


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Delete tables listed by :func:`tables_made`, once nothing reads them any more."""
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    made.clear()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    for made in _MADE:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, row: str, purpose: str = "numbered") -> DataFrame:
    """A stored copy of ``df`` with a distinct number in column ``row`` of each row."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), purpose)

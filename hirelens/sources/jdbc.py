"""Warehouse tables to and from a relational database over JDBC.

Writes use batched inserts with a bounded number of concurrent connections.
The jobs and job-skill tables are read back in parallel: one partition per
first hex digit of ``job_id`` plus one for any other value, so the reads
split evenly without a numeric key.  The skills and audit tables are small
(one row per skill name, one per load) and are read as one partition.

The driver class and credentials come from ``properties``, as for
``DataFrameWriter.jdbc``; the database's JDBC driver must be on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schemas import JOB_SKILLS, JOBS, SCRAPE_RUNS, SKILLS

HEX_DIGITS = "0123456789abcdef"
TABLES = {"jobs": JOBS, "job_skills": JOB_SKILLS, "skills": SKILLS, "scrape_runs": SCRAPE_RUNS}
SPLIT_BY_JOB = ("jobs", "job_skills")


def job_id_predicates(column: str = "job_id") -> list[str]:
    """WHERE clauses that together select every row exactly once."""
    starts = [f"{column} LIKE '{d}%'" for d in HEX_DIGITS]
    rest = f"({column} IS NULL OR NOT ({' OR '.join(starts)}))"
    return starts + [rest]


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                 mode: str = "append", connections: int = 8, batch_size: int = 10_000) -> None:
    """Write each table (``jobs``, ``job_skills``, ``skills``, ``scrape_runs``)."""
    for name, df in tables.items():
        columns = [f.name for f in TABLES[name].fields]
        (df.select(*columns).write.mode(mode)
         .option("numPartitions", connections).option("batchsize", batch_size)
         .jdbc(url, name, properties=properties))


def read_tables(spark: SparkSession, url: str, properties: dict[str, str],
                fetch_size: int = 10_000) -> dict[str, DataFrame]:
    """Read the four tables back with their declared schemas."""
    props = {**properties, "fetchsize": str(fetch_size)}
    out = {}
    for name, schema in TABLES.items():
        if name in SPLIT_BY_JOB:
            df = spark.read.jdbc(url, name, predicates=job_id_predicates(), properties=props)
        else:
            df = spark.read.jdbc(url, name, properties=props)
        out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return out


def jdbc_roundtrip(tables: dict[str, DataFrame], url: str, properties: dict[str, str]
                   ) -> DataFrame:
    """Write the tables, read them back, and report ``table, written, read``."""
    spark = next(iter(tables.values())).sparkSession
    write_tables(tables, url, properties)
    back = read_tables(spark, url, properties)
    rows = [(name, tables[name].count(), back[name].count()) for name in tables]
    return spark.createDataFrame(rows, "table string, written bigint, read bigint")

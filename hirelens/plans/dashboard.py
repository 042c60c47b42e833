"""Dashboard datasets and chart data written as CSV, with a manifest.

Each dataset is one report over the warehouse, written to
``<folder>/<dataset>/`` as CSV with a header row whose first name carries a
UTF-8 byte-order mark (spreadsheet and BI tools read the file as UTF-8 then).
Array columns are written as JSON text.  A dataset that fails is reported in
the manifest with its error and the others are still written.

Reports of a bounded number of rows are written as a single file; those that
grow with the jobs, roles, cities or search terms keep their partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.plans import overview as O
from hirelens.plans import salary as SAL
from hirelens.plans import skills as SK
from hirelens.sources.csv_snapshot import write_counted

BOM = "\ufeff"
MANIFEST = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])

Builder = Callable[[DataFrame, DataFrame], DataFrame]

# The dashboard's eight datasets, with the limits the dashboard uses.
EXPORT_DATASETS: list[tuple[str, Builder, bool]] = [
    ("jobs_clean", lambda jobs, links: O.jobs_clean(jobs, links), False),
    ("skills_frequency", lambda jobs, links: SK.top_skills(jobs, links, n=50), True),
    ("skill_cooccurrence", lambda jobs, links: SK.skill_cooccurrence(jobs, links, top_n=20), True),
    ("salary_bands", lambda jobs, links: SAL.salary_bands(jobs, min_jobs=3), False),
    ("location_heatmap", lambda jobs, links: O.location_heatmap(jobs), False),
    ("jobs_over_time", lambda jobs, links: O.jobs_over_time(jobs), False),
    ("top_companies", lambda jobs, links: O.top_hiring_companies(jobs, n=30), True),
    ("overview_kpis", lambda jobs, links: O.overview_stats(jobs), True),
]

# The chart datasets of the analysis stage.
CHART_DATASETS: list[tuple[str, Builder, bool]] = [
    ("top_skills", lambda jobs, links: SK.top_skills(jobs, links, n=25), True),
    ("cooccurrence_matrix", lambda jobs, links: SK.cooccurrence_matrix(jobs, links, top_n=15),
     True),
    ("role_salary_ranges", lambda jobs, links: SAL.role_salary_ranges(jobs, top_n=12), True),
    ("salary_box_by_experience", lambda jobs, links: SAL.salary_box_by_experience(jobs), True),
    ("top_paying_cities", lambda jobs, links: SAL.top_paying_cities(jobs, top_n=10), True),
]


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text; BOM before the first column name."""
    cols = []
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            col = F.to_json(col)
        cols.append(col.alias(BOM + field.name if i == 0 else field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool) -> int:
    """Write ``df`` as CSV with a BOM header and return the rows written."""
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    return write_counted(out, path)


def _message(error: Exception) -> str:
    return str(error).strip() or type(error).__name__


def write_datasets(spark: SparkSession, datasets: list[tuple[str, Builder, bool]],
                   jobs: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Build and write each dataset; a failure is recorded, not raised."""
    manifest = []
    for name, build, single_file in datasets:
        try:
            rows = write_csv(build(jobs, links), f"{folder.rstrip('/')}/{name}", single_file)
            manifest.append((name, rows, None))
        except Exception as error:
            manifest.append((name, None, _message(error)))
    return spark.createDataFrame(manifest, MANIFEST)


def dashboard_export(jobs: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Write the eight dashboard datasets; manifest ``dataset, rows, error``."""
    return write_datasets(jobs.sparkSession, EXPORT_DATASETS, jobs, links, folder)


def analyze_reports(jobs: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Write the five chart datasets, then the dashboard export; one manifest
    row per dataset (13 in all)."""
    spark = jobs.sparkSession
    charts = write_datasets(spark, CHART_DATASETS, jobs, links, f"{folder.rstrip('/')}/charts")
    export = dashboard_export(jobs, links, f"{folder.rstrip('/')}/export")
    return charts.unionByName(export)

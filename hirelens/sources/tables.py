"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """Reads the tables of one folder by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # The project's tables.
    def board_pages(self) -> DataFrame:
        return self.read("board_pages")

    def run_files(self) -> DataFrame:
        return self.read("run_files")

    def raw_postings(self) -> DataFrame:
        return self.read("raw_postings")

    def jobs(self) -> DataFrame:
        return self.read("warehouse_jobs")

    def job_skills(self) -> DataFrame:
        return self.read("warehouse_job_skills")

    def skills(self) -> DataFrame:
        return self.read("warehouse_skills")

    def runs(self) -> DataFrame:
        return self.read("warehouse_runs")

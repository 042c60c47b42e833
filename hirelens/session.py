"""Spark session defaults and shared working folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Settings every hirelens job relies on: UTC for all timestamp arithmetic,
# adaptive execution for runtime partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Lists of up to so many values reach the file filters, as small loads need it.
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    # Else Spark looks for files with a task for each landed file, up to 10,000 each time.
    LISTING_TASKS: "100",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """The default for listing tasks, also on a session made elsewhere.

    A stream looks for files by the settings of the session it was started on.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, SESSION_DEFAULTS[LISTING_TASKS])
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; hirelens keeps warehouses, "
            "snapshots and stream progress in that shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hirelens/{purpose}-{uuid.uuid4().hex[:12]}"

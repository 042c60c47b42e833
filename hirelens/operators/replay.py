"""Load many raw run files as successive loads, in one set-based pass.

Loading files one after another inserts each job with the first file (in
the chosen order) that holds it.  Instead of one load per file (a chain of
small jobs whose state is the warehouse), :func:`load_files` decides every
job's inserting file with one grouping on ``job_id``, then writes all loads'
partitions and audit rows together.  The tables and counts equal those of
the sequential loads.

Each file is its own load with ``run_id`` = file name without ``.json`` and
its own audit row.  The rows a call writes go to ``load_run`` partitions
(dynamic partition overwrite): one per file, or one for the whole call when
the caller names a ``group``, which keeps the partition count bounded by
calls rather than by files.  Rows stored under the call's own partitions are
left out of the "already stored" side, so a call stopped midway and repeated
with the same files (and group) recomputes the same rows and ends in the same
state.  One commit makes all of a call's loads visible; if another load was
committed meanwhile, the new jobs are worked out again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.ordering import running_offsets
from hirelens.operators import clean as C
from hirelens.operators.coerce import coerce_job_rows
from hirelens.operators.commits import State
from hirelens.operators.warehouse import ID_FILTERS, PARTITION, Warehouse, _delete
from hirelens.schemas import JOB_COLUMN_NAMES

ORDER = "_order"


def default_run_id(file_name: F.Column) -> F.Column:
    """A file's run id: its name without the ``.json`` suffix."""
    return F.regexp_replace(file_name, r"\.json$", "")


def _write_partitions(df: DataFrame, path: str) -> None:
    """Replace exactly the ``load_run`` partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**ID_FILTERS)
     .partitionBy(PARTITION).parquet(path))


def _stored(wh: Warehouse, table: str, state: State, own: list[str]) -> DataFrame:
    """Rows of ``table`` in ``state`` that loads other than the call's ``own`` have written."""
    others = replace(state, loads=tuple(x for x in state.loads if x not in set(own)))
    return wh.read(table, state=others)


def load_files(wh: Warehouse, raw: DataFrame, order_by: Sequence[str] = (),
               load_time: dt.datetime | None = None,
               files: DataFrame | None = None, group: str | None = None,
               running_total: bool = True) -> DataFrame:
    """Load each distinct ``file_name`` of ``raw`` as its own batch, in the
    order of ``order_by`` (per-file columns, for example ``arrived_at``),
    then ``file_name``; return per file ``file_name, run_id, inserted,
    skipped, skills_inserted, jobs_total``, in that order.

    ``raw`` holds raw posting rows (``file_name``, ``pos`` and the raw
    fields, plus the ``order_by`` columns).  Files without titled rows give
    zeros.  Repeated ``(file_name, pos)`` rows count once.  ``files``
    (``file_name`` and the ``order_by`` columns) lists the files to load when
    some have no rows at all, such as run files with an empty jobs array.
    ``group`` names the one ``load_run`` partition all of the call's rows go
    to; by default each file's rows go to a partition named by its run id.
    Without ``running_total`` the ``jobs_total`` column is left out.
    """
    spark = wh.spark
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ts = F.lit(load_time).cast("timestamp")
    staging = f"{wh.root.rstrip('/')}/_staging/files-{uuid.uuid4().hex[:8]}"
    order = F.struct(*[F.col(c) for c in order_by], F.col("file_name"))

    listed = raw if files is None else files
    files = (listed.select("file_name", *order_by).distinct()
             .withColumn("run_id", default_run_id(F.col("file_name")))
             .withColumn(PARTITION, F.lit(group) if group else F.col("run_id"))
             .withColumn(ORDER, order))
    files.write.parquet(f"{staging}/files")
    files = spark.read.parquet(f"{staging}/files")

    keyed = C.prepare_keys(raw.drop(*order_by))
    # One row per (file, job): each file's own batch after its deduplication.
    batches = C.keep_first(keyed, ["file_name", "job_id"], ["pos"])
    batches = batches.join(files.select("file_name", "run_id", PARTITION, ORDER), "file_name")
    batches.write.parquet(f"{staging}/batches")
    batches = spark.read.parquet(f"{staging}/batches")

    own = [r[0] for r in files.select(PARTITION).distinct().collect()]
    while True:
        state = wh.state()
        stored = _stored(wh, "jobs", state, own).select("job_id")
        before = stored.count() if running_total else 0
        # Only the stored ids that the batches hold take part in the anti-join.
        known = stored.join(batches.select("job_id"), "job_id", "left_semi").distinct()
        unseen = batches.join(known, "job_id", "left_anti")
        first = C.keep_first(unseen, ["job_id"], [ORDER])
        inserted = (coerce_job_rows(C.derive_fields(first), load_time,
                                    keep=("file_name", "run_id", PARTITION, ORDER))
                    .withColumn("created_at", ts))
        inserted.write.parquet(f"{staging}/inserted-{state.number}")
        inserted = spark.read.parquet(f"{staging}/inserted-{state.number}")

        _write_partitions(inserted.select(*JOB_COLUMN_NAMES, PARTITION), wh.path("jobs", state))
        links = inserted.select("job_id", F.explode(F.array_distinct("skills")).alias("skill_name"),
                                PARTITION, ORDER)
        _write_partitions(links.select("job_id", "skill_name", PARTITION), wh.path("job_skills", state))
        first_seen = (links.groupBy("skill_name")
                      .agg(F.min_by(F.col(PARTITION), F.col(ORDER)).alias(PARTITION))
                      .join(_stored(wh, "skills", state, own).select("skill_name"), "skill_name",
                            "left_anti"))
        _write_partitions(first_seen.select("skill_name", F.lit(None).cast("string").alias("category"),
                                            ts.alias("created_at"), PARTITION), wh.path("skills", state))

        totals = batches.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("total"),
            F.min_by(F.struct("source", "search_query", "search_location"), F.col("pos")).alias("h"))
        new = inserted.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("inserted"),
            F.sum(F.size(F.array_distinct("skills"))).alias("skills_inserted"))
        stats = (files.join(totals, "file_name", "left").join(new, "file_name", "left")
                 .select("file_name", "run_id", PARTITION, ORDER,
                         F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                         F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                         F.coalesce("skills_inserted", F.lit(0)).cast("long").alias("skills_inserted"),
                         *[F.when(F.col("total").isNull(), "").otherwise(F.col(f"h.{field}")).alias(name)
                           for field, name in (("source", "source"), ("search_query", "query"),
                                               ("search_location", "location"))]))
        stats.write.parquet(f"{staging}/stats-{state.number}")
        stats = spark.read.parquet(f"{staging}/stats-{state.number}")
        _write_partitions(
            stats.select("run_id", "source", "query", "location",
                         F.col("total").cast("int").alias("total_scraped"),
                         F.col("inserted").cast("int").alias("inserted"),
                         (F.col("total") - F.col("inserted")).cast("int").alias("skipped"),
                         ts.alias("ran_at"), PARTITION),
            wh.path("scrape_runs", state))
        if wh.commits.add(state.with_loads(own)):
            break

    counts = ["file_name", "run_id", "inserted",
              (F.col("total") - F.col("inserted")).alias("skipped"), "skills_inserted"]
    if running_total:
        ordered = running_offsets(stats, ORDER, "inserted", out_col="_before")
        result = ordered.select(*counts, (F.lit(before) + F.col("_before") + F.col("inserted"))
                                .cast("long").alias("jobs_total"), ORDER)
    else:
        result = stats.select(*counts, ORDER)
    result.write.parquet(f"{staging}/result")
    for part in ("files", "batches", f"inserted-{state.number}", f"stats-{state.number}"):
        _delete(spark, f"{staging}/{part}")
    return spark.read.parquet(f"{staging}/result").orderBy(ORDER).drop(ORDER)


def replay_files(wh: Warehouse, raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Load each distinct ``file_name`` of ``raw`` as its own batch, in
    ascending binary name order, and return per file ``run_id, inserted,
    skipped, skills_inserted, jobs_total``.

    The loads share one partition, named for the set of files: repeating the call
    replaces it, and another set of files gets its own.
    """
    names = raw.select("file_name").distinct().agg(
        F.count("*"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()
    group = f"replay-{names[0]}-{int(names[1] or 0) % (1 << 64):x}"
    return load_files(wh, raw, (), load_time, group=group).drop("file_name")

"""The Parquet warehouse and its incremental, retry-safe load.

Layout under one root folder, every table partitioned by ``load_run``
(the load that wrote the rows; NULL for rows seeded from an existing
warehouse):

    jobs/load_run=<run>/         the stored postings (the JOBS schema)
    job_skills/load_run=<run>/   one row per (job_id, skill_name) link
    skills/load_run=<run>/       skill names in first-seen order of loads
    scrape_runs/load_run=<run>/  one audit row per completed load
    _commits/                    which loads readers see, change by change

A load writes only its own partitions, which nobody reads before the load is
committed.  A load stopped midway is rerun with the same run id: it computes the
same new rows and replaces its partitions, ending with the same tables and counts
as an uninterrupted load.  A completed load rerun returns its recorded counts and
changes nothing.

Loads may overlap.  One that finds another committed since it began leaves out the
jobs that the other has stored meanwhile, and commits after it.  A rewrite of all
jobs (:mod:`hirelens.operators.rewrite`) puts the tables in a folder of their own
and switches to it with one commit.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.commits import CommitLog, State
from hirelens.schemas import JOB_COLUMN_NAMES, JOB_SKILLS, JOBS, SCRAPE_RUNS, SKILLS

PARTITION = "load_run"
TABLE_SCHEMAS = {"jobs": JOBS, "job_skills": JOB_SKILLS, "skills": SKILLS,
                 "scrape_runs": SCRAPE_RUNS}

# Every jobs file carries a filter of its ids.  A load of up to SMALL_BATCH jobs passes its
# ids to the scan of the stored ones, which then skips the files that hold none of them.
ID_FILTERS = {"parquet.bloom.filter.enabled#job_id": "true", "parquet.bloom.filter.fpp#job_id": "0.0001",
              "parquet.bloom.filter.adaptive.enabled": "true"}
SMALL_BATCH = 1_000

LOAD_RESULT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()), T.StructField("skills_inserted", T.LongType()),
])


def _with_partition(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.StringType())])


@dataclass
class Warehouse:
    """Handle on a warehouse root folder."""

    spark: SparkSession
    root: str

    @property
    def commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root.rstrip('/')}/_commits")

    def state(self) -> State:
        """What readers see now."""
        return self.commits.latest() or State()

    def path(self, table: str, state: State | None = None) -> str:
        folder = (state or self.state()).folder
        return "/".join(part for part in (self.root.rstrip("/"), folder, table) if part)

    def partition_path(self, table: str, run_id: str, state: State | None = None) -> str:
        # Spark reads these signs in a partition's folder name as %XX.
        escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", run_id)
        return f"{self.path(table, state)}/{PARTITION}={escaped}"

    def written(self, table: str, state: State | None = None) -> DataFrame:
        """All rows in the folder of ``table``, those of unfinished loads too."""
        return (self.spark.read.schema(_with_partition(TABLE_SCHEMAS[table]))
                .parquet(self.path(table, state)))

    def read(self, table: str, with_partition: bool = False, state: State | None = None) -> DataFrame:
        """The rows of ``table`` in ``state``, by default the latest one."""
        state = state or self.state()
        df = self.written(table, state).filter(
            F.col(PARTITION).isNull() | F.col(PARTITION).isin(list(state.loads)))
        return df if with_partition else df.drop(PARTITION)

    def jobs(self) -> DataFrame:
        return self.read("jobs")

    def job_skills(self) -> DataFrame:
        return self.read("job_skills")

    def skills(self) -> DataFrame:
        return self.read("skills")

    def runs(self) -> DataFrame:
        return self.read("scrape_runs")

    @classmethod
    def create(cls, spark: SparkSession, root: str, jobs: DataFrame | None = None,
               job_skills: DataFrame | None = None, skills: DataFrame | None = None,
               runs: DataFrame | None = None) -> Warehouse:
        """A new warehouse at ``root``, empty or seeded from existing tables."""
        wh = cls(spark, root)
        seeds = {"jobs": jobs, "job_skills": job_skills, "skills": skills, "scrape_runs": runs}
        for table, seed in seeds.items():
            schema = TABLE_SCHEMAS[table]
            if seed is None:
                seed = spark.createDataFrame([], schema)
            rows = seed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            rows.write.mode("errorifexists").options(**ID_FILTERS).parquet(f"{wh.path(table)}/{PARTITION}="
                                                     "__HIVE_DEFAULT_PARTITION__")
        wh.commits.add(State())
        return wh

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str) -> Warehouse:
        """The warehouse at ``root``, created empty if it does not exist yet."""
        wh = cls(spark, root)
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(wh.path("scrape_runs", State()))
        if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            return wh
        return cls.create(spark, root)

    def own(self, table: str, run_id: str) -> DataFrame:
        return (self.read(table, with_partition=True)
                .filter(F.col(PARTITION) == run_id).drop(PARTITION))


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _recorded(wh: Warehouse, run_id: str) -> DataFrame | None:
    """The counts of a load that already completed under ``run_id``."""
    audit = wh.runs().filter(F.col("run_id") == run_id).limit(1).collect()
    if not audit:
        return None
    links = wh.own("job_skills", run_id).count()
    row = audit[0]
    return wh.spark.createDataFrame(
        [(run_id, int(row["inserted"] or 0), int(row["skipped"] or 0), links)], LOAD_RESULT)


@dataclass
class LoadOutcome:
    """What one load appended, for callers that report more than the counts."""

    run_id: str
    inserted: int
    skipped: int
    skills_inserted: int
    new_skills: DataFrame | None = None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.run_id, self.inserted, self.skipped, self.skills_inserted)], LOAD_RESULT)


def load_batch(wh: Warehouse, batch: DataFrame, run_id: str,
               load_time: dt.datetime | None = None,
               order_by: Sequence[str] = ("file_name", "pos")) -> LoadOutcome:
    """Insert the batch's jobs that are not stored yet, their skill links and
    new skill names, and one audit row; stored jobs are never updated.

    ``batch`` is coerced job rows (``coerce_job_rows``) with unique ``job_id``
    and the ``order_by`` columns that define its first-arriving row.
    """
    spark = wh.spark
    done = _recorded(wh, run_id)
    if done is not None:
        row = done.collect()[0]
        return LoadOutcome(run_id, row["inserted"], row["skipped"], row["skills_inserted"])
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ts = F.lit(load_time).cast("timestamp")
    staging = f"{wh.root.rstrip('/')}/_staging/load-{uuid.uuid4().hex[:8]}"

    # Materialise the batch once: cleaning is the expensive part and every
    # step below reads it.
    batch.write.parquet(f"{staging}/batch")
    staged = spark.read.parquet(f"{staging}/batch")
    n_batch = staged.count()

    first = F.min_by(F.struct("source", "search_query", "search_location"),
                     F.struct(*order_by))
    head = staged.agg(first.alias("f")).collect()[0]["f"]
    source, query, location = (head["source"], head["search_query"],
                               head["search_location"]) if head else ("", "", "")

    new = staged.withColumn("created_at", ts)
    seen: State | None = None
    while True:
        # The jobs stored since the last look: at first all, then those of other loads.
        state = wh.state()
        stored_ids = holding(_added(wh, "jobs", seen, state), new, n_batch)
        # Only the stored ids that the batch holds take part in the anti-join.
        known = stored_ids.join(new.select("job_id"), "job_id", "left_semi").distinct()
        step = f"{staging}/new-{state.number}"
        new.join(known, "job_id", "left_anti").write.parquet(step)
        new, seen = spark.read.parquet(step), state
        inserted, skills_inserted = _write_load(wh, state, new, run_id, ts)
        audit = spark.createDataFrame(
            [(run_id, source, query, location, int(n_batch), int(inserted),
              int(n_batch - inserted), load_time)], SCRAPE_RUNS)
        audit.write.mode("overwrite").parquet(wh.partition_path("scrape_runs", run_id, state))
        if wh.commits.add(state.with_loads([run_id])):
            break
    _delete(spark, staging)
    return LoadOutcome(run_id, inserted, n_batch - inserted, skills_inserted)


def holding(stored: DataFrame, batch: DataFrame, size: int) -> DataFrame:
    """The ``job_id`` of the stored jobs, for a small batch only of those that it holds."""
    stored = stored.select("job_id")
    if size > SMALL_BATCH:
        return stored
    return stored.where(F.col("job_id").isin([r["job_id"] for r in batch.select("job_id").collect()]))


def _added(wh: Warehouse, table: str, before: State | None, now: State) -> DataFrame:
    """Rows of ``table`` that loads have added between two states; all without the first."""
    if before is None:
        return wh.read(table, state=now)
    return wh.written(table, now).filter(
        F.col(PARTITION).isin([x for x in now.loads if x not in before.loads]))


def _write_load(wh: Warehouse, state: State, new: DataFrame, run_id: str, ts: Column) -> tuple[int, int]:
    """Write the load's jobs, links and new skill names to its partitions; return the
    numbers of jobs and links."""
    spark = wh.spark
    (new.select(*JOB_COLUMN_NAMES).write.mode("overwrite").options(**ID_FILTERS)
     .parquet(wh.partition_path("jobs", run_id, state)))
    links = (new.select("job_id", F.explode(F.array_distinct("skills")).alias("skill_name"))
             .filter(F.col("skill_name").isNotNull()))
    written_links = wh.partition_path("job_skills", run_id, state)
    links.write.mode("overwrite").parquet(written_links)
    names = spark.read.parquet(written_links).select("skill_name").distinct()
    new_names = names.join(wh.read("skills", state=state).select("skill_name"), "skill_name", "left_anti")
    (new_names.select("skill_name", F.lit(None).cast("string").alias("category"),
                      ts.alias("created_at"))
     .write.mode("overwrite").parquet(wh.partition_path("skills", run_id, state)))
    return new.count(), spark.read.parquet(written_links).count()


def skills_of_load(wh: Warehouse, run_id: str) -> DataFrame:
    """Distinct skills of the jobs a load inserted, flagged ``is_new`` when the
    load added the name to the skills table."""
    names = wh.own("job_skills", run_id).select("skill_name").distinct()
    added = wh.own("skills", run_id).select("skill_name").withColumn("is_new", F.lit(True))
    return (names.join(added, "skill_name", "left")
            .select("skill_name", F.coalesce("is_new", F.lit(False)).alias("is_new")))


def _row_rule_violations(df: DataFrame, table: str, key: Column) -> DataFrame:
    """Not-null and length violations of one frame, found in one scan."""
    from hirelens.functions.rules import MAX_LENGTHS, NOT_NULL

    def hit(test: Column, rule: str, column: str) -> Column:
        return F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))

    checks = [hit(F.col(c).isNull(), "not_null", c) for c in NOT_NULL[table] if c in df.columns]
    checks += [hit(F.length(c) > limit, "max_length", c)
               for c, limit in MAX_LENGTHS[table].items() if c in df.columns]
    found = df.select(key.alias("row_key"),
                      F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return found.select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name")


def constraint_audit(batch_jobs: DataFrame, batch_links: DataFrame, stored_jobs: DataFrame,
                     stored_links: DataFrame, skills: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows that break the warehouse rules, one per (table, key, rule, column).

    Checked: a batch's coerced jobs and links, and the stored tables.  Rules:
    not_null, max_length (characters), unique (a key value seen twice in one
    stored table) and foreign_key (a stored link whose job or skill is not
    stored).  Clean data gives no rows.  Each frame is scanned once for its
    row rules; uniqueness and foreign keys are one aggregation or anti-join
    per table.
    """
    def tag(df: DataFrame, table: str, key: Column, rule: str, column: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                         F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))

    link_key = F.concat_ws("|", "job_id", "skill_name")
    checked = [
        ("jobs", batch_jobs, F.col("job_id")), ("jobs", stored_jobs, F.col("job_id")),
        ("job_skills", batch_links, link_key), ("job_skills", stored_links, link_key),
        ("skills", skills, F.col("skill_name")), ("scrape_runs", runs, F.col("run_id")),
    ]
    parts = [_row_rule_violations(df, table, key) for table, df, key in checked]
    keys = [("jobs", stored_jobs, ["job_id"]), ("job_skills", stored_links, ["job_id", "skill_name"]),
            ("skills", skills, ["skill_name"]), ("scrape_runs", runs, ["run_id"])]
    for table, df, cols in keys:
        dup = df.groupBy(*cols).count().filter(F.col("count") > 1)
        parts.append(tag(dup, table, F.concat_ws("|", *cols), "unique", "|".join(cols)))
    for column, parent in (("job_id", stored_jobs), ("skill_name", skills)):
        orphans = stored_links.join(parent.select(column), column, "left_anti")
        parts.append(tag(orphans, "job_skills", link_key, "foreign_key", column))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()

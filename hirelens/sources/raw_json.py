"""Raw JSON run files: parse, unnest, conform and write.

A run file holds one object: the run header (``run_id, source, query,
location, scraped_at, total_jobs``) and a ``jobs`` array of raw postings.
Run files arrive either as a table of ``(file_name, body, arrived_at)`` rows or
as a folder of ``*.json`` files; :func:`read_run_folder` turns the second
into the first, so one parser serves both.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.ordering import running_offsets
from hirelens.schemas import CORRUPT_COLUMN, RAW_FIELDS, RAW_POSTING, RUN_ENVELOPE

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
                 "allowSingleQuotes": "false"}
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# Header values and the jobs as text, so that no value's type spoils the file.
_HEADER = ("run_id string, source string, query string, location string, scraped_at string, "
           f"total_jobs string, jobs string, {CORRUPT_COLUMN} string")

WRITTEN_HEADER = "run_id string, source string, query string, location string, total_jobs long"
RENAMES_AT_ONCE = 16


def landed_files(files: DataFrame) -> DataFrame:
    """``(file_name, body, arrived_at)`` of whole text files that Spark reads or streams.

    A file in a ``file_name=<name>`` folder takes that name; ``arrived_at`` is its
    modification time.
    """
    path = F.col("_metadata.file_path")

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # A partition folder's name is escaped once more than a plain file's name.
    from_partition = decoded(decoded(F.regexp_extract(path, r"file_name=([^/]+)/[^/]+$", 1)))
    base = decoded(F.regexp_extract(path, r"([^/]+)$", 1))
    return files.select(
        F.when(from_partition != "", from_partition).otherwise(base).alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("arrived_at"))


def read_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.json`` file under ``folder`` as one ``(file_name, body, arrived_at)`` row."""
    return landed_files(spark.read.option("wholetext", True).option("recursiveFileLookup", True)
                        .option("pathGlobFilter", "*.json").text(folder))


def parse_envelopes(run_files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``file_name``, the columns ``keep``, the parsed envelope ``env`` and ``valid`` (body is JSON)."""
    body = F.trim(F.col("body"))
    # A body is one JSON value when it stays one inside an object and inside an array.
    member = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")),
                         f"body string, {CORRUPT_COLUMN} string", _JSON_OPTIONS)
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)
    header = F.from_json(body, _HEADER, _JSON_OPTIONS)
    jobs = F.when(header["jobs"].startswith("["), F.from_json(header["jobs"], "array<string>", _STRICT))
    job = RUN_ENVELOPE["jobs"].dataType.elementType
    no_job = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in job.fields])
    parsed = run_files.select(
        "file_name", *keep, member.alias("member"), items.alias("items"), F.struct(
            *[header[n].alias(n) for n in ("run_id", "source", "query", "location", "scraped_at")],
            header["total_jobs"].try_cast("long").alias("total_jobs"),
            F.transform(jobs, lambda j: F.coalesce(F.from_json(j, job, _STRICT), no_job)).alias("jobs"),
        ).alias("env"))
    one = F.col(f"member.{CORRUPT_COLUMN}").isNull() & (F.size("items") == 1)
    return parsed.select("file_name", *keep, "env", F.coalesce(one, F.lit(False)).alias("valid"))


def postings_of(parsed: DataFrame) -> DataFrame:
    """Raw postings of the files that :func:`parse_envelopes` has parsed."""
    rows = (parsed.filter("valid")
            .select("file_name", F.posexplode("env.jobs").alias("pos", "job")))
    return rows.select("file_name", F.col("pos").cast("int").alias("pos"),
                       *[F.col(f"job.{name}").alias(name) for name in RAW_FIELDS])


def raw_json_scan(run_files: DataFrame, file_name: str) -> DataFrame:
    """Raw postings of one named run file; invalid JSON, no ``jobs`` key or an
    empty array give no rows."""
    return postings_of(parse_envelopes(run_files.filter(F.col("file_name") == file_name)))


def scan_run_files(run_files: DataFrame) -> DataFrame:
    """Raw postings of every run file (no arrival rank, no emptiness check)."""
    return postings_of(parse_envelopes(run_files))


def raw_dir_scan(run_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All postings of all run files with their arrival rank, plus quarantine.

    ``arrival`` is the 1-based rank of ``(file_name, pos)``: the postings of all
    files with a smaller name, plus ``pos + 1``.  The per-file offsets are
    computed on one row per file, never on the postings.  Files that are not
    valid JSON give no postings and one quarantine row ``(file_name, reason)``.
    An empty set of files is an error.
    """
    if run_files.limit(1).count() == 0:
        raise ValueError("no raw run files to read")
    parsed = parse_envelopes(run_files)
    sizes = (parsed.filter("valid")
             .select("file_name", F.coalesce(F.size("env.jobs"), F.lit(0))
                     .cast("long").alias("n_jobs")))
    sizes = sizes.withColumn("n_jobs", F.greatest("n_jobs", F.lit(0)))
    offsets = running_offsets(sizes, "file_name", "n_jobs").select("file_name", "offset")
    postings = (postings_of(parsed).join(offsets, "file_name")
                .withColumn("arrival", F.col("offset") + F.col("pos") + 1).drop("offset"))
    columns = [f.name for f in RAW_POSTING.fields] + ["arrival"]
    quarantine = (parsed.filter(~F.col("valid"))
                  .select("file_name", F.lit("invalid JSON").alias("reason")))
    return postings.select(*columns), quarantine


def raw_conform(df: DataFrame) -> DataFrame:
    """Exactly the 13 raw posting columns in order and type; absent ones NULL,
    extra ones dropped."""
    cols = []
    for field in RAW_POSTING.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


RAW_CONFORM_SQL = """
SELECT file_name, pos, source, title, company, location, date_posted, job_url, description,
       salary_raw, search_query, search_location, scraped_at
FROM raw_postings
"""


def run_envelopes(postings: DataFrame) -> DataFrame:
    """One row per run file: the header fields and the ordered jobs array.

    Repeated ``(file_name, pos)`` rows count once.  A run file is written by
    one task, so a run's postings are gathered into one row; the set is
    deduplicated in the partial aggregation before the shuffle.
    """
    job = F.struct(F.col("pos"), *[F.col(n) for n in RAW_FIELDS])
    grouped = postings.groupBy("file_name").agg(
        F.sort_array(F.collect_set(job)).alias("_jobs"),
        F.max("scraped_at").alias("scraped_at"))
    first = F.col("_jobs")[0]
    return grouped.select(
        "file_name",
        F.regexp_extract("file_name", r"^[^_]*_(.*)\.json$", 1).alias("run_id"),
        first["source"].alias("source"),
        first["search_query"].alias("query"),
        first["search_location"].alias("location"),
        "scraped_at",
        F.size("_jobs").cast("long").alias("total_jobs"),
        F.transform("_jobs", lambda j: F.struct(*[j[n].alias(n) for n in RAW_FIELDS]))
        .alias("jobs"))


def write_envelopes(envelopes: DataFrame, folder: str) -> None:
    """Write each envelope as one UTF-8 JSON file ``<folder>/<file_name>``.

    A run file of the same name is replaced; other files in ``folder`` are left
    alone.  Spark writes the files side by side, and each then takes its name.
    """
    spark = envelopes.sparkSession
    folder = folder.rstrip("/")
    staging = f"{folder}/_writing-{uuid.uuid4().hex[:12]}"
    # Nobody reads the staging folder before the job ends, so tasks put their files there themselves.
    (envelopes.repartition("file_name").write.option("ignoreNullFields", False)
     .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
     .partitionBy("file_name").json(staging))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    names = hadoop.FileContext.getFileContext(conf)
    written = hadoop.Path(staging)
    files = written.getFileSystem(conf)
    parts = hadoop.FileUtil.stat2Paths(files.globStatus(hadoop.Path(written, "file_name=*/part-*")))
    path = hadoop.Path  # looked up once: this is a call to the JVM, as are all below

    def take_name(number: int) -> None:
        part = parts[number]
        name = unquote(part.toString().split("/")[-2].partition("=")[2])
        target = path(f"{folder}/{name}")
        # A plain rename is much quicker than a replacing one, but some file systems refuse
        # it where the name is taken.
        if not files.rename(part, target):
            names.rename(part, target, replace)

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(take_name, range(len(parts))))
    files.delete(written, True)


def written_headers(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """``file_name`` and the header ``env`` of the run files in ``folder`` that ``names`` lists.

    Only for files written by :func:`write_envelopes`, whose jobs needn't be parsed again.
    """
    files = read_run_folder(spark, folder).join(names, "file_name", "left_semi")
    return files.select("file_name", F.from_json("body", WRITTEN_HEADER).alias("env"))


def raw_json_sink(postings: DataFrame, folder: str) -> DataFrame:
    """Write one JSON run file per ``file_name`` and return the per-run summary
    ``file_name, run_id, source, query, location, total_jobs``."""
    envelopes = run_envelopes(postings)
    write_envelopes(envelopes, folder)
    # The names written, taken from the input rather than the envelopes, so
    # the gathering is not computed twice.
    names = postings.select("file_name").distinct()
    return written_headers(envelopes.sparkSession, folder, names).select(
        "file_name", "env.run_id", "env.source", "env.query", "env.location", "env.total_jobs")

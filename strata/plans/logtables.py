"""Log jobs that leave tables behind: the typed log table, its incremental
loader, field indexes with pruned lookups, the time-ordered copy, and the
statistics report."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import logline as L
from strata.operators import index as idx
from strata.operators import logs as ops
from strata.plans.common import CRAWLER_LOG, raw_lines
from strata.session import new_work_dir
from strata.sources.lines import dedupe_lines, nonempty_lines, with_value
from strata.sources.tables import list_children, path_exists, write_table

# --- typed log table ---------------------------------------------------------


def load_log_table(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse raw log lines into ``out_dir/valid`` (partitioned by log_date) and
    ``out_dir/quarantine`` (file, line_no, line, reason).  Repeated lines are
    removed before parsing, while a row is just its text.  The parsed lines are
    persisted once for both writes; overwrite mode makes reruns replace
    rather than duplicate."""
    write_log_parts(lines, f"{out_dir}/valid", f"{out_dir}/quarantine")
    return read_log_table(lines.sparkSession, out_dir)


def write_log_parts(lines: DataFrame, valid_path: str, quarantine_path: str) -> None:
    parsed = ops.split_lines(nonempty_lines(lines))
    ok = F.col("ts").isNotNull() & F.col("rest").isNotNull()
    tagged = parsed.select(
        "file", "line_no", "value", L.utc_date(F.col("ts")).alias("log_date"), *ops.LOG_FIELDS, ok.alias("_ok")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(tagged.where("_ok").select(*ops.TABLE_COLUMNS), valid_path, ["log_date"])
        write_table(
            tagged.where("NOT _ok").select(
                "file", "line_no", F.col("value").alias("line"),
                F.when(F.col("rest").isNotNull(), F.lit("time")).otherwise(F.lit("fields")).alias("reason"),
            ),
            quarantine_path,
        )
    finally:
        tagged.unpersist()


def read_log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ops.TABLE_SCHEMA).parquet(f"{out_dir}/valid").select(*ops.TABLE_COLUMNS)


def log_to_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "log_table")
    return load_log_table(raw_lines(spark, data_dir, CRAWLER_LOG), out)


# --- incremental load ---------------------------------------------------------


def _committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    names = list_children(spark, f"{table_dir}/_commits")
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch=")
                  and path_exists(spark, f"{table_dir}/_commits/{n}/_SUCCESS"))


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files recorded by committed batches."""
    batches = _committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], "file string")
    paths = [f"{table_dir}/_commits/batch={b}" for b in batches]
    return spark.read.parquet(*paths).select("file")


def incremental_load(lines: DataFrame, table_dir: str) -> int | None:
    """Append the files of ``lines`` not yet loaded into the table at table_dir.

    A batch writes its valid rows and quarantine under ``valid/batch=<b>`` and
    ``quarantine/batch=<b>`` folders
    (overwrite, so a half-written batch from a stopped run is replaced), and
    only then records its files in ``_commits/batch=<b>``.  Readers see
    committed batches only, so a run stopped at any point is invisible and
    the rerun redoes it with the same batch number.  Returns the batch number,
    or None when there was nothing new."""
    spark = lines.sparkSession
    done = _committed_batches(spark, table_dir)
    batch = (done[-1] + 1) if done else 1
    arrived = lines.select("file").distinct()
    new_files = arrived.join(loaded_files(spark, table_dir), "file", "left_anti")
    new_files = new_files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if new_files.isEmpty():
            return None
        fresh = lines.join(new_files, "file", "left_semi")
        write_log_parts(fresh, f"{table_dir}/valid/batch={batch}", f"{table_dir}/quarantine/batch={batch}")
        new_files.write.mode("overwrite").parquet(f"{table_dir}/_commits/batch={batch}")
    finally:
        new_files.unpersist()
    return batch


def read_incremental_table(spark: SparkSession, table_dir: str, part: str = "valid") -> DataFrame:
    """Rows of committed batches only (partition pruning on batch)."""
    batches = _committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], ops.TABLE_SCHEMA)
    schema = ops.TABLE_SCHEMA if part == "valid" else "file string, line_no bigint, line string, reason string"
    return spark.read.schema(f"{schema}, batch int").parquet(f"{table_dir}/{part}").where(F.col("batch").isin(batches))


def log_incremental_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append newly arrived log files to the typed table; returns the table."""
    table_dir = table_dir or new_work_dir(spark, "log_incremental")
    incremental_load(raw_lines(spark, data_dir, CRAWLER_LOG), table_dir)
    return read_incremental_table(spark, table_dir).select(*ops.TABLE_COLUMNS)


# --- indexes ----------------------------------------------------------------


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_records(with_value(raw_lines(spark, data_dir, CRAWLER_LOG)))


def inverted_index(spark: SparkSession, data_dir: str, field: str = "download_id") -> DataFrame:
    """Postings of every key, kept as rows in a key-bucketed table, then
    presented as one postings array per key."""
    idx.check_field(field)
    out = new_work_dir(spark, f"index_{field}")
    idx.write_index(_valid(spark, data_dir), field, out)
    return idx.postings_arrays(idx.read_index(spark, out))


def inverted_index_distinct(spark: SparkSession, data_dir: str, field: str = "download_id") -> DataFrame:
    idx.check_field(field)
    return idx.distinct_postings(_valid(spark, data_dir), field)


def build_index(spark: SparkSession, data_dir: str, field: str = "download_id", path: str | None = None) -> str:
    """Write the index of the log on one field and return its path, for any number of lookups."""
    idx.check_field(field)
    path = path or new_work_dir(spark, f"index_{field}")
    idx.write_index(_valid(spark, data_dir), field, path)
    return path


def index_lookup(
    spark: SparkSession, data_dir: str, field: str = "download_id", value: str = "crawler-13", index: str | None = None
) -> DataFrame:
    """One key's records, read from the single bucket that holds them.  ``index`` is
    the path that ``build_index`` returned for the field; without it a new index is built."""
    return idx.lookup(spark, index or build_index(spark, data_dir, field), value).select(*ops.LOG_COLUMNS)


def index_preview(spark: SparkSession, data_dir: str, field: str = "download_id", n: int = 10) -> DataFrame:
    idx.check_field(field)
    return idx.preview(_valid(spark, data_dir), field, n)


def _mention_index_count(spark: SparkSession, data_dir: str, client: str, out: str) -> DataFrame:
    mentions = ops.repo_mentions(_valid(spark, data_dir))
    idx.write_index(mentions.select(*ops.LOG_COLUMNS), "download_id", out)
    hits = idx.lookup(spark, out, client)
    keyed = hits.where(L.mentions_repo(F.col("rest"))).select(L.repo_key(F.col("rest")).alias("repo"))
    return keyed.agg(F.count_distinct("repo").cast("long").alias("n")).select(F.lit(client).alias("client"), "n")


def index_distinct_repos(spark: SparkSession, data_dir: str, client: str = "crawler-13") -> DataFrame:
    """A client's distinct repositories answered from the mention index by client."""
    return _mention_index_count(spark, data_dir, client, new_work_dir(spark, "mention_index"))


def client_index_report(spark: SparkSession, data_dir: str, client: str = "crawler-13") -> DataFrame:
    """Distinct repositories of one client by scan and by index, and the top repository."""
    valid = _valid(spark, data_dir)
    mentions = ops.repo_mentions(valid)
    scan = ops.client_distinct_repos(mentions, client).withColumnRenamed("n", "n_scan")
    by_index = _mention_index_count(spark, data_dir, client, new_work_dir(spark, "mention_index")).withColumnRenamed(
        "n", "n_index"
    )
    top = ops.top_k(ops.repo_counts(mentions), "repo", "n", 1).select(
        F.lit(client).alias("client"), F.col("repo").alias("top_repo"), F.col("n").alias("top_repo_n")
    )
    return scan.join(by_index, "client").join(top, "client", "left").select(
        "client", "n_scan", "n_index", "top_repo", "top_repo_n"
    )


def time_range_lookup(
    spark: SparkSession,
    data_dir: str,
    start: str = "2030-04-10 00:00:00",
    end: str = "2030-04-10 06:00:00",
) -> DataFrame:
    """Valid records with start <= ts < end, read from a copy of the log that
    is partitioned by day and sorted by ts, so the range reads the matching
    day folders and, within them, only row groups whose ts statistics overlap."""
    out = new_work_dir(spark, "log_by_time")
    valid = _valid(spark, data_dir)
    (
        valid.repartitionByRange("log_date", "ts")
        .sortWithinPartitions("log_date", "ts")
        .write.mode("overwrite")
        .partitionBy("log_date")
        .parquet(out)
    )
    lo = F.to_timestamp(F.lit(start + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    hi = F.to_timestamp(F.lit(end + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    return (
        spark.read.schema(ops.TABLE_SCHEMA).parquet(out)
        .where((F.col("log_date") >= F.lit(start[:10]).cast("date")) & (F.col("log_date") <= F.lit(end[:10]).cast("date")))
        .where((F.col("ts") >= lo) & (F.col("ts") < hi))
        .select(*ops.LOG_COLUMNS)
    )


# --- report -------------------------------------------------------------------


def log_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log statistics job: the raw log is read and parsed once (persisted),
    every metric is computed from that, and the report is written."""
    lines = with_value(raw_lines(spark, data_dir, CRAWLER_LOG)).where(F.length("value") > 0)
    parsed = dedupe_lines(ops.split_lines(lines).select("file", "line_no", *ops.LOG_FIELDS))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = F.col("ts").isNotNull() & F.col("rest").isNotNull()
        counts = parsed.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(ok & (F.col("debug_level") == "WARN")).alias("warn_lines"),
            F.count_if(ok & (F.col("retrieval_stage") == "api_client.rb")).alias("stage_lines"),
            F.count_if(
                ok & (F.col("retrieval_stage") == "api_client.rb")
                & (F.col("rest").contains("Repo") | F.col("rest").contains("repos"))
            ).alias("stage_repo_lines"),
        )
        def metric(name: str, key: str | None, col: str):
            return F.struct(
                F.lit(name).alias("metric"), F.lit(key).cast("string").alias("key"), F.col(col).alias("n")
            )

        first = counts.select(
            F.inline(F.array(
                metric("lines", None, "lines"),
                metric("warn_lines", "WARN", "warn_lines"),
                metric("stage_lines", "api_client.rb", "stage_lines"),
                metric("stage_repo_lines", "api_client.rb", "stage_repo_lines"),
            ))
        )
        valid = parsed.where(ok)
        req = ops.client_request_counts(valid)
        top_http = ops.top_k(req, "download_id", "n_requests").select(
            F.lit("top_client_http").alias("metric"), F.col("download_id").alias("key"), "n")
        top_failed = ops.top_k(req.where("n_failed > 0"), "download_id", "n_failed").select(
            F.lit("top_client_failed").alias("metric"), F.col("download_id").alias("key"), "n")
        top_repo = ops.top_k(ops.repo_counts(ops.repo_mentions(valid)), "repo", "n").select(
            F.lit("top_repo").alias("metric"), F.col("repo").alias("key"), "n")
        hours = ops.hourly_activity(valid).select(
            F.lit("hour").alias("metric"), F.col("hour").cast("string").alias("key"), "n")
        report = first.unionByName(top_http).unionByName(top_failed).unionByName(top_repo).unionByName(hours)
        out = new_work_dir(spark, "log_stats_report")
        write_table(report.select("metric", "key", F.col("n").cast("long").alias("n")).coalesce(1), out)
    finally:
        parsed.unpersist()
    return spark.read.parquet(out)

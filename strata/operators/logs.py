"""Crawler log parsing, filtering and statistics.

Input to the parsers is a DataFrame of (file, line_no, value) as made by
``strata.sources.lines.with_value``.  The parsers are narrow (no shuffle);
deduplication of repeated (file, line_no) rows is done after filtering and
projection, so the shuffle carries only the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import logline as L
from strata.sources.lines import LINE_KEY, dedupe_lines, with_value

LOG_FIELDS = ["debug_level", "ts", "download_id", "retrieval_stage", "rest"]
LOG_COLUMNS = ["file", "line_no"] + LOG_FIELDS
TABLE_COLUMNS = ["file", "line_no", "log_date"] + LOG_FIELDS
TABLE_SCHEMA = (
    "file string, line_no bigint, log_date date, debug_level string, ts timestamp, "
    "download_id string, retrieval_stage string, rest string"
)


def computed(df: DataFrame, **values: Column) -> DataFrame:
    """df with further columns, each worked out once per row.

    Filters on a plain new column are pushed below it with a copy of its whole
    expression; they don't pass a generator, even one that makes a single row."""
    return df.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def split_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, value) -> raw pieces plus the parsed ts.  Narrow."""
    parts = computed(lines.select("file", "line_no", "value"), _parts=L.split_parts(F.col("value")))
    time_text = F.get("_parts", 1)
    staged = computed(parts, _tail=L.split_tail(F.get("_parts", 3)), ts=L.parse_log_time(time_text))
    return staged.select(
        "file",
        "line_no",
        "value",
        F.get("_parts", 0).alias("debug_level"),
        time_text.alias("time_text"),
        F.get("_parts", 2).alias("download_id"),
        F.get("_tail", 0).alias("retrieval_stage"),
        F.get("_tail", 1).alias("rest"),
        "ts",
    )


def _well_formed() -> Column:
    return F.col("ts").isNotNull() & F.col("rest").isNotNull()


def parse_strict(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Five fields per line; a malformed line becomes an all-null record that is kept."""
    ok = _well_formed()
    out = split_lines(lines).select(
        "file", "line_no", *[F.when(ok, F.col(c)).alias(c) for c in LOG_FIELDS]
    )
    return dedupe_lines(out) if dedupe else out


def parse_lenient(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Keep whatever leading pieces a line has; a bad time nulls only ts."""
    out = split_lines(lines).select("file", "line_no", *LOG_FIELDS)
    return dedupe_lines(out) if dedupe else out


def valid_records(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Well-formed records (ts and rest present) with their UTC log_date,
    one per (file, line_no)."""
    out = (
        split_lines(lines)
        .where(_well_formed())
        .select("file", "line_no", L.utc_date(F.col("ts")).alias("log_date"), *LOG_FIELDS)
    )
    return dedupe_lines(out) if dedupe else out


def line_reasons(raw_lines: DataFrame) -> DataFrame:
    """Every distinct line with its quality reason: 'empty', 'fields', 'time' or 'ok'."""
    reason = (
        F.when(F.length("value") == 0, F.lit("empty"))
        .when(F.col("rest").isNull(), F.lit("fields"))
        .when(F.col("ts").isNull(), F.lit("time"))
        .otherwise(F.lit("ok"))
    )
    return dedupe_lines(split_lines(with_value(raw_lines)).select("file", "line_no", "value", reason.alias("reason")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not well-formed, with reason 'fields' (fewer
    than five pieces) or 'time' (five pieces, unparsable time)."""
    s = split_lines(lines)
    five = F.col("rest").isNotNull()
    out = s.where(~_well_formed()).select(
        "file", "line_no", F.col("value").alias("line"),
        F.when(five, F.lit("time")).otherwise(F.lit("fields")).alias("reason"),
    )
    return dedupe_lines(out)


def quarantine_report(raw_lines: DataFrame) -> DataFrame:
    """Count of distinct lines per reason; all four reasons always present."""
    reasons = F.array(*[F.lit(r) for r in ("empty", "fields", "time", "ok")])
    counts = line_reasons(raw_lines).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    spark = raw_lines.sparkSession
    all_reasons = spark.range(1).select(F.explode(reasons).alias("reason"))
    return all_reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


# --- filters ---------------------------------------------------------------


def http_requests(logs: DataFrame, failed_only: bool = False) -> DataFrame:
    """API client requests carrying an http(s) URL; optionally failed ones only."""
    cond = L.is_http_request(F.col("retrieval_stage"), F.col("rest"))
    if failed_only:
        cond = cond & L.is_failed_request(F.col("rest"))
    return logs.where(cond)


def repo_mentions(logs: DataFrame, strict: bool = False, keep_null: bool = False) -> DataFrame:
    """Records that mention a repository, with its owner/name key; null keys are
    dropped unless keep_null is set."""
    key = L.repo_key_strict(F.col("rest")) if strict else L.repo_key(F.col("rest"))
    keyed = computed(logs.where(L.mentions_repo(F.col("rest"))), repo=key)
    return keyed if keep_null else keyed.where(F.col("repo").isNotNull())


# --- counts ----------------------------------------------------------------


def once(df: DataFrame, **values: Column) -> DataFrame:
    """One row per line with only the given values, so that removing repeated
    lines shuffles these and not the whole record."""
    return dedupe_lines(df.select(*LINE_KEY, *[v.alias(k) for k, v in values.items()]))


def count_rows(df: DataFrame) -> DataFrame:
    """One row with n, also on empty input."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"))


def level_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("debug_level").agg(F.count(F.lit(1)).alias("n"))


def stage_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("retrieval_stage").agg(F.count(F.lit(1)).alias("n"))


def stage_repo_row_count(logs: DataFrame, stage: str = "api_client.rb") -> DataFrame:
    """Rows of one stage whose message contains 'Repo' or 'repos' (rows, not repositories)."""
    cond = (F.col("retrieval_stage") == F.lit(stage)) & (
        F.col("rest").contains("Repo") | F.col("rest").contains("repos")
    )
    return logs.agg(F.count_if(cond).cast("long").alias("n"))


def client_request_counts(logs: DataFrame) -> DataFrame:
    """HTTP requests and failed requests per client (partial aggregation
    absorbs the hot client before the shuffle)."""
    requests = once(http_requests(logs), download_id=F.col("download_id"), failed=L.is_failed_request(F.col("rest")))
    return requests.groupBy("download_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if("failed").cast("long").alias("n_failed")
    )


def client_failure_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        "download_id", "n_requests", "n_failed",
        (F.col("n_failed").cast("double") / F.col("n_requests").cast("double")).alias("failure_rate"),
    )


def failed_counts(logs: DataFrame) -> DataFrame:
    failed = once(http_requests(logs, failed_only=True), download_id=F.col("download_id"))
    return failed.groupBy("download_id").agg(F.count(F.lit(1)).alias("n"))


def hourly_activity(logs: DataFrame) -> DataFrame:
    return once(logs, hour=L.utc_hour(F.col("ts"))).groupBy("hour").agg(F.count(F.lit(1)).alias("n"))


def repo_counts(mentions: DataFrame) -> DataFrame:
    return once(mentions, repo=F.col("repo")).groupBy("repo").agg(F.count(F.lit(1)).alias("n"))


def client_distinct_repos(mentions: DataFrame, client: str) -> DataFrame:
    """Exact distinct repositories of one client, by scanning the mentions."""
    n = mentions.where(F.col("download_id") == F.lit(client)).agg(
        F.count_distinct("repo").cast("long").alias("n")
    )
    return n.select(F.lit(client).alias("client"), "n")


def top_k(df: DataFrame, key: str, count_col: str, k: int = 1, out_count: str = "n") -> DataFrame:
    """The k rows with the largest count, ties to the smaller key (binary
    string order, i.e. code-point order).  Planned as TakeOrderedAndProject:
    each task keeps only its k best rows."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k).select(
        key, F.col(count_col).alias(out_count)
    )


def failed_status_counts(logs: DataFrame) -> DataFrame:
    """Per client and status: the integer right after the first 'Status code: ', else null."""
    status = F.regexp_extract(F.col("rest"), r"(?s)^.*?Status code: ([0-9]*)", 1)
    return (
        once(http_requests(logs, failed_only=True), download_id=F.col("download_id"), status=F.when(status != "", status.try_cast("int")))
        .groupBy("download_id", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_client_activity(logs: DataFrame) -> DataFrame:
    failed = L.is_http_request(F.col("retrieval_stage"), F.col("rest")) & L.is_failed_request(F.col("rest"))
    days = once(logs, download_id=F.col("download_id"), day=L.utc_date(F.col("ts")), failed=failed)
    return days.groupBy("download_id", "day").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("failed").cast("long").alias("n_failed")
    )


def repo_daily_activity(mentions: DataFrame) -> DataFrame:
    days = once(mentions, repo=F.col("repo"), day=L.utc_date(F.col("ts")), failed=F.col("rest").contains("Failed"))
    return days.groupBy("repo", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").cast("long").alias("n_failed"))


def api_quota_low_points(logs: DataFrame) -> DataFrame:
    """Lowest 'Remaining: N' per client and UTC hour of API client records."""
    txt = F.regexp_extract(F.col("rest"), r"Remaining: ([0-9]+)", 1)
    return (
        logs.where((F.col("retrieval_stage") == "api_client.rb") & (txt != ""))
        .select(
            "download_id",
            L.truncate_seconds(F.col("ts"), 3600).alias("window_start"),
            txt.try_cast("decimal(38,0)").alias("remaining"),
        )
        .groupBy("download_id", "window_start")
        .agg(F.min("remaining").cast("long").alias("min_remaining"), F.count(F.lit(1)).alias("n"))
    )


def late_line_report(logs: DataFrame) -> DataFrame:
    """Per file, records whose ts falls before the day named in the file name."""
    day_txt = F.regexp_extract(F.col("file"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    day_start = F.try_to_timestamp(F.concat(day_txt, F.lit(" 00:00:00 +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    lag = F.unix_seconds(F.col("day_start")) - F.unix_seconds(F.col("ts"))
    return (
        logs.select("file", "ts", F.when(day_txt != "", day_start).alias("day_start"))
        .where(F.col("day_start").isNotNull() & (F.col("ts") < F.col("day_start")))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_late"), F.max(lag).cast("long").alias("max_lag_seconds"))
    )

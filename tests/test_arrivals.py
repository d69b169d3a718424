"""Tables that grow, come in parts, or hold nothing valid."""

import shutil

from pyspark.sql import functions as F

from strata.operators import cluster, logs
from strata.plans import logtables
from strata.plans import logs as log_plans
from strata.plans.logtables import log_incremental_load


def write(df, path, parts=1):
    df.repartition(parts).write.mode("append").parquet(str(path))


def test_incremental_load_sees_files_that_arrive_later(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/crawler_log.parquet")
    old = F.pmod(F.xxhash64("file"), F.lit(2)) == 0
    target = tmp_path / "data" / "crawler_log.parquet"
    write(lines.where(old), target)
    first = log_incremental_load(spark, str(tmp_path / "data"), str(tmp_path / "table")).count()
    write(lines.where(~old), tmp_path / "later")
    for part in (tmp_path / "later").glob("part-*"):  # copied in from outside Spark
        shutil.copy(part, target)
    second = log_incremental_load(spark, str(tmp_path / "data"), str(tmp_path / "table")).count()
    assert first < second == logtables.log_to_table_load(spark, sf0001).count()


def test_no_valid_line_gives_no_rows(spark, lines_df, tmp_path):
    write(lines_df([("a-2030-04-01.log", 1, "garbage"), ("a-2030-04-01.log", 2, "")]), tmp_path / "crawler_log.parquet")
    for job in (logtables.log_to_table_load, log_incremental_load, logtables.inverted_index, logtables.index_lookup, logtables.time_range_lookup):
        assert job(spark, str(tmp_path)).count() == 0
    assert logtables.index_distinct_repos(spark, str(tmp_path)).first()["n"] == 0


def test_counts_shuffle_no_message_text(spark, sf0001, capsys):
    for job in (log_plans.log_hourly_activity, log_plans.repo_activity_counts, log_plans.client_request_counts, log_plans.top_client_failed):
        job(spark, sf0001).explain("formatted")
        exchanges = [x for x in capsys.readouterr().out.split("\n\n") if ") Exchange" in x]
        assert exchanges and not any("rest#" in x or "line#" in x for x in exchanges)


def test_status_code_is_the_first_one(spark, lines_df):
    line = "WARN, 2030-04-02T10:31:07+00:00, c-1 -- api_client.rb: Failed request. URL: https://x.example/, Status code: none, Status code: 404"
    values = lines_df([("f", 1, line)]).withColumnRenamed("line", "value")
    assert [(r.status, r.n) for r in logs.failed_status_counts(logs.valid_records(values)).collect()] == [(None, 1)]


def test_saved_model_serves_only_the_same_start(spark, tmp_path):
    points = spark.createDataFrame([([float(x), 0.0],) for x in range(12)], "features array<double>")
    for start in ([[0.0, 0.0], [11.0, 0.0]], [[0.0, 0.0], [5.0, 0.0], [11.0, 0.0]]):
        assert len(cluster.fit(points, start, model_dir=str(tmp_path / "model")).centroids) == len(start)

"""Incremental loads and streams: restarts neither lose nor duplicate lines."""

import os

from pyspark.sql import functions as F

from strata.operators import logs as ops
from strata.plans import logtables
from strata.sources.lines import read_lines, with_value


def _split_by_file(spark, sf_dir, landing, n_parts):
    """Write the crawler log as several arriving Parquet files, grouped by source file."""
    lines = read_lines(spark, os.path.join(sf_dir, "crawler_log.parquet"))
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    groups = [files[i::n_parts] for i in range(n_parts)]
    paths = []
    for k, g in enumerate(groups):
        p = os.path.join(landing, f"part-{k:03d}")
        lines.where(F.col("file").isin(g)).write.parquet(p)
        paths.append(p)
    return lines, paths


def _expected_valid(lines):
    return sorted(ops.valid_records(with_value(lines)).select(*ops.TABLE_COLUMNS).collect())


def test_incremental_load_survives_a_stop(spark, sf0001, tmp_path):
    lines, paths = _split_by_file(spark, sf0001, str(tmp_path / "landing"), 3)
    table = str(tmp_path / "table")
    first = spark.read.parquet(paths[0])
    assert logtables.incremental_load(first, table) == 1
    # a stopped run: batch 2 data written, commit record never written
    second = spark.read.parquet(paths[0], paths[1])
    logtables.write_log_parts(spark.read.parquet(paths[1]), f"{table}/valid/batch=2", f"{table}/quarantine/batch=2")
    assert logtables.incremental_load(second, table) == 2  # redone under the same number
    # a re-shipped file adds nothing, then the rest arrives
    assert logtables.incremental_load(second, table) is None
    logtables.incremental_load(spark.read.parquet(*paths), table)
    got = sorted(logtables.read_incremental_table(spark, table).select(*ops.TABLE_COLUMNS).collect())
    assert got == _expected_valid(lines)

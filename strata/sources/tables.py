"""Writing and reading the jobs' output tables.

Tables are plain Parquet folders under the shared storage root.  Tables that
are merged into over time (the current catalog) are kept as numbered
snapshots ``v=000001``, ``v=000002``, ...; a snapshot counts once Spark has
written its ``_SUCCESS`` marker, so a run that dies half-way leaves nothing a
reader would pick up, and rerunning it simply writes the snapshot again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in list_children(spark, table_dir):
        if name.startswith("v=") and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/v={versions[-1]:06d}" if versions else None


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write df as the next snapshot of a versioned table; returns its path.
    Overwrite mode makes a retried write of the same version idempotent."""
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_dir}/v={nxt:06d}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write df once to a fresh folder under the shared storage root and read it
    back with its own schema: later steps reuse it, and a lost executor costs no
    recomputation of what led to it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: time zone, shared storage for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so that displayed timestamps and any
    session-zone dependent expression agree with the UTC semantics of the jobs.
    The jobs themselves compute hours and dates from epoch seconds, so they do
    not depend on this setting."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for the tables the jobs write.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared checkpoint
    folder) or the SparkContext checkpoint directory.  Only a local-mode
    session without either setting gets a private temporary folder; on a
    cluster a missing setting is an error, since executors cannot share a
    machine-local folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: the jobs need a shared folder to write tables"
            )
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="strata-")
            sc.setCheckpointDir(_LOCAL_FALLBACK[key])
        root = sc.getCheckpointDir() or _LOCAL_FALLBACK[key]
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the storage root for one job run."""
    return f"{storage_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named line table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")

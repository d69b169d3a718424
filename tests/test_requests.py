"""Jobs over API requests, checked against plain Python over the same records."""

import gzip
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from strata.functions.logline import repo_key
from strata.operators.logs import valid_records
from strata.plans import logs, requests


def test_recrawl_list(spark, sf0001):
    asked = logs.log_http_requests(spark, sf0001).where(F.col("rest").contains("codehub.example/repos/"))
    by_repo = defaultdict(lambda: ([], []))
    for r in asked.select(repo_key(F.col("rest")).alias("repo"), "ts", F.col("rest").contains("Failed request").alias("failed")).collect():
        by_repo[r.repo][r.failed].append(r.ts)
    wanted = set()
    for repo, (good, bad) in by_repo.items():
        still = [t for t in bad if not good or t > max(good)]
        if repo and still:
            wanted.add((repo, len(still), min(still), max(still), max(good, default=None)))
    assert wanted and {tuple(r) for r in requests.repo_recrawl_list(spark, sf0001).collect()} == wanted


def outages(times, threshold, width):
    """Merge bursts, as sets of requests, until no two share one."""
    bursts = [{i for i, u in enumerate(times) if t <= u < t + width} for t in times]
    merged = []
    for burst in (b for b in bursts if len(b) >= threshold):
        touching = [m for m in merged if m & burst]
        merged = [m for m in merged if not m & burst] + [burst.union(*touching)]
    return {(min(times[i] for i in m), max(times[i] for i in m), len(m)) for m in merged}

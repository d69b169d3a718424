"""Activity, as-of and overlap queries against reference SQL and plain Python."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.operators import activity as ops
from strata.operators import catalog as catalog_ops
from strata.operators import templates
from strata.plans import activity, catalog, logs
from strata.plans import activity_sql as A
from strata.plans.catalog_sql import CATALOG_VERSION_AT_MENTION

from oracle_util import assert_same

CASES = [
    (activity.activity_cube, A.ACTIVITY_CUBE),
    (activity.log_message_templates, A.LOG_MESSAGE_TEMPLATES),
    (catalog.catalog_version_at_mention, CATALOG_VERSION_AT_MENTION),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference(spark, data_root, query, sql, folder):
    path = f"{data_root}/{folder}"
    assert_same(query(spark, path), path, sql)


def test_frequent_stages_are_cut_into_parts(spark):
    """Made-up messages: one stage holds nearly all records; its templates must not depend on the cut."""
    rows = [("busy", f"Added user u{n}", day(n % 9)) for n in range(300)] + [("rare", "Done", day(1)), ("none", "x", day(2))]
    rows += [("none", f"y{n}", day(2)) for n in range(99)]
    records = spark.createDataFrame(rows, "retrieval_stage string, rest string, ts timestamp")
    (parts,) = templates.frequent_stages(records, 100).where("retrieval_stage = 'busy'").collect()
    assert parts._rows == 3
    got = {(r.retrieval_stage, r.template): r.n for r in templates.message_templates(records, least_records=100).collect()}
    assert got == {("busy", "Added user *"): 300, ("rare", "Done"): 1, ("none", "*"): 100}


def test_subtotals_are_summed_one_by_one(spark, sf0001):
    assert "Expand" not in activity.activity_cube(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def day(n, hour=0):
    return dt.datetime(2030, 4, 1) + dt.timedelta(days=n, hours=hour)


def test_catalog_version_follows_renames_and_second_ids(spark):
    """Made-up catalog: id 1 leaves repository r on day 4; id 2 holds r from day 2 to day 3."""
    history = [("1", None, day(1), "a", "r"), ("1", day(1), day(4), "b", "r"), ("1", day(4), None, "b", "s"),
               ("2", day(2), day(3), "c", "r"), ("2", day(3), None, "c", "t"), ("3", None, None, "d", "u"), ("4", None, None, "e", "u")]
    versions = spark.createDataFrame(history, "id string, valid_from timestamp, valid_to timestamp, language string, repo string").withColumn("deleted", F.lit("0"))
    wanted = {("r", day(0)): ("1", "a"), ("r", day(1)): ("1", "b"), ("r", day(2)): ("2", "c"), ("r", day(2, 5)): ("2", "c"), ("r", day(3)): ("1", "b"),
              ("r", day(4)): (None, None), ("r", day(9)): (None, None), ("s", day(3)): (None, None), ("s", day(5)): ("1", "b"), ("u", day(5)): ("4", "e"), ("x", day(1)): (None, None)}
    mentions = spark.createDataFrame([("f", i, "c", ts, repo) for i, (repo, ts) in enumerate(wanted)], "file string, line_no bigint, download_id string, ts timestamp, repo string")
    got = catalog_ops.versions_at_mentions(mentions, versions).collect()
    assert len(got) == len(wanted) and {(r.repo, r.ts): (r.id, r.language) for r in got} == wanted


def overlaps(outages):
    for x, y in combinations(sorted(outages), 2):
        if x[0] != y[0] and max(x[2], y[2]) <= min(x[3], y[3]):
            yield (*x[:3], *y[:3], max(x[2], y[2]), min(x[3], y[3]))


def test_rolling_repos_come_from_daily_summaries(spark, sf001, tmp_path):
    sketches = activity.write_repo_sketches(spark, sf001, str(tmp_path / "sketches"))
    by_day = defaultdict(set)
    for r in logs.log_repo_mentions(spark, sf001).select("ts", "repo").collect():
        by_day[r.ts.date()].add(r.repo)
    got = {r.day: r.n_est for r in activity.rolling_active_repos(spark, "unused", sketches=sketches).collect()}
    assert got.keys() == by_day.keys()
    for last, estimate in got.items():
        exact = len(set().union(*(by_day[last - dt.timedelta(days=n)] for n in range(7) if last - dt.timedelta(days=n) in by_day)))
        assert abs(estimate - exact) <= 0.05 * exact
    everything = ops.distinct_between(sketches, "2000-01-01", "2100-01-01").first().n_est
    exact = len(set().union(*by_day.values()))
    assert abs(everything - exact) <= 0.05 * exact
    assert ops.distinct_between(sketches, "2000-01-01", "2000-01-02").first().n_est == 0

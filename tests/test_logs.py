"""Hand cases for log parsing, repository keys and log statistics."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import logline as L
from strata.operators import logs as ops
from strata.sources.lines import nonempty_lines, with_value

# Made-up crawler log lines for the test, with malformed and repeated rows.
HAND_LOG = [
    "INFO, 2020-01-02T10:00:00+00:00, c-1 -- api_client.rb: Successful request. URL: https://api.codehub.example/repos/ann/alpha/issues?page=2, Remaining: 9, Total: 12 ms",
    "WARN, 2020-01-02T10:30:00+00:00, c-2 -- api_client.rb: Failed request. URL: https://api.codehub.example/repos/ann/alpha/pulls, Status code: 404",
    "INFO, 2020-01-02T11:00:00+00:00, c-1 -- api_client.rb: Successful request. URL: https://api.codehub.example/users/bob",
    "DEBUG, 2020-01-02T13:00:00+02:00, c-1 -- store.rb: Repo bob/beta exists",
    "WARN, 2020-01-02T11:15:00Z, c-2 -- fetch.rb: Failed to load Repo ann/alpha",
    "INFO, 2020-01-02T12:00:00+0000, c-3 -- store.rb: Added Repository entry",
    "WARN, not-a-time, c-3 -- store.rb: Repo bob/beta exists",
    "WARN, 2020-01-02T12:00:00+00:00, c-3 -- no stage separator",
    "ERROR, 2020-01-02T12:00:00+00:00, c-3",
    "ERROR, 2020-01-02T12:00:00+00:00",
    "garbage",
    "",
    "DEBUG, 2020-01-02T13:00:00+02:00, c-1 -- store.rb: Repo bob/beta exists\r",
    "INFO, 2020-02-30T12:00:00+00:00, c-3 -- store.rb: impossible date",
    "INFO, 2020-01-02 12:00:00+00:00, c-3 -- store.rb: space instead of T",
]


def hand_lines(lines_df):
    rows = [("f1.log", i + 1, t) for i, t in enumerate(HAND_LOG)]
    rows.append(("f1.log", 4, HAND_LOG[3]))  # a chunk shipped twice
    return lines_df(rows)


def test_nonempty_lines_dedupes_and_strips_cr(lines_df):
    out = {(r.line_no, r.value) for r in nonempty_lines(hand_lines(lines_df)).collect()}
    assert len(out) == 14
    assert (13, HAND_LOG[3]) in out


def test_parse_strict_nulls_malformed(lines_df):
    lines = with_value(hand_lines(lines_df)).where(F.length("value") > 0)
    rows = {r.line_no: r for r in ops.parse_strict(lines).collect()}
    assert len(rows) == 14
    assert rows[1].debug_level == "INFO" and rows[1].ts == dt.datetime(2020, 1, 2, 10, 0)
    assert rows[4].ts == dt.datetime(2020, 1, 2, 11, 0)  # +02:00 offset
    assert rows[5].ts == dt.datetime(2020, 1, 2, 11, 15)  # Z
    assert rows[6].ts == dt.datetime(2020, 1, 2, 12, 0)  # +0000
    for bad in (7, 8, 9, 10, 11, 14, 15):
        assert rows[bad].debug_level is None and rows[bad].rest is None, bad


def test_parse_lenient_keeps_leading_pieces(lines_df):
    lines = with_value(hand_lines(lines_df)).where(F.length("value") > 0)
    rows = {r.line_no: r for r in ops.parse_lenient(lines).collect()}
    assert rows[7].ts is None and rows[7].download_id == "c-3" and rows[7].rest == "Repo bob/beta exists"
    assert rows[8].retrieval_stage == "no stage separator" and rows[8].rest is None
    assert rows[9].download_id == "c-3" and rows[9].retrieval_stage is None
    assert rows[10].ts == dt.datetime(2020, 1, 2, 12, 0) and rows[10].download_id is None
    assert rows[11].debug_level == "garbage" and rows[11].ts is None


def test_counts_and_rankings(lines_df):
    lines = with_value(hand_lines(lines_df))
    valid = ops.valid_records(lines)
    assert valid.count() == 7
    req = {r.download_id: (r.n_requests, r.n_failed) for r in ops.client_request_counts(valid).collect()}
    assert req == {"c-1": (2, 0), "c-2": (1, 1)}
    assert ops.top_k(ops.client_request_counts(valid), "download_id", "n_requests").collect()[0].asDict() == {
        "download_id": "c-1", "n": 2}
    hours = {r.hour: r.n for r in ops.hourly_activity(valid).collect()}
    assert hours == {10: 2, 11: 4, 12: 1}
    mentions = ops.repo_mentions(valid)
    counts = {r.repo: r.n for r in ops.repo_counts(mentions).collect()}
    assert counts == {"ann/alpha": 3, "bob/beta": 2, "Added": 1}
    assert ops.top_k(ops.repo_counts(mentions), "repo", "n").collect()[0].repo == "ann/alpha"


def test_quarantine_report_has_all_reasons(lines_df):
    rows = {r.reason: r.n for r in ops.quarantine_report(hand_lines(lines_df)).collect()}
    assert rows == {"empty": 1, "fields": 4, "time": 3, "ok": 7}


def test_repo_key_rules(spark):
    # Made-up messages covering each branch of the key rules.
    cases = [
        ("x codehub.example/repos/a/b/c?p=1", "a/b", "a/b"),
        ("codehub.example/repos/a?p=1", "a", "a"),
        ("codehub.example/repos/a/", "a", "a"),
        ("codehub.example/repos/", None, None),
        ("codehub.example/repos/?p=1", None, None),
        ("codehub.example/repos/a/b, Remaining: 9", "a/b, Remaining: 9", "a/b"),
        ("codehub.example/repos/a/\r", "a/\r", "a/\r"),
        ("Repo a/b exists", "a/b", "a/b"),
        ("Repo a/b, then", "a/b,", "a/b"),
        ("Added Repository entry", "Added", None),
        ("missing Repo", None, None),
        ("https://codehub.example/a/b", "https://codehub.example/a/b", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(L.repo_key(F.col("t")).alias("k"), L.repo_key_strict(F.col("t")).alias("s")).collect()
    for (text, lenient, strict), row in zip(cases, got):
        assert row.k == lenient, text
        assert row.s == strict, text


def test_time_parse_shapes(spark):
    cases = {
        "2030-04-01T10:00:00+00:00": dt.datetime(2030, 4, 1, 10),
        "2030-04-01T10:00:00-05:00": dt.datetime(2030, 4, 1, 15),
        "2030-04-01T10:00:00+0530": dt.datetime(2030, 4, 1, 4, 30),
        "2030-04-01T10:00:00+05": dt.datetime(2030, 4, 1, 5),
        "2030-04-01T10:00:00Z": dt.datetime(2030, 4, 1, 10),
        "2030-04-01T10:00:00": None,
        "2030-04-31T10:00:00Z": None,
        "1900000000": None,
        "2030-04-01T10:00:00+00:00 x": None,
        "2030-04-01T10:00:00+00:00\r": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", L.parse_log_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_offsets_up_to_a_day(spark):
    """Every offset from -23:59 to +23:59 counts, larger ones don't."""
    noon, cases = dt.datetime(2030, 4, 3, 12), {
        "Z": 0, "+00": 0, "+19:00": -19 * 60, "+2300": -23 * 60, "-23:59": 23 * 60 + 59, "+10:59": -659, "-05": 300,
        "+24:00": None, "+10:60": None, "-1:00": None, "+100": None, "": None, "z": None, " +00:00": None,
    }
    df = spark.createDataFrame([(k, f"2030-04-03T12:00:00{k}") for k in cases] + [("date", "2030-02-30T12:00:00Z")], "k string, t string")
    got = {r.k: r.ts for r in df.select("k", L.parse_log_time(F.col("t")).alias("ts")).collect()}
    assert got == {k: None if m is None else noon + dt.timedelta(minutes=m) for k, m in cases.items()} | {"date": None}


def test_a_line_is_split_once(lines_df):
    """Filters on parsed values read the values, not copies of the parsing."""
    mentions = ops.repo_mentions(ops.valid_records(with_value(hand_lines(lines_df)), dedupe=False))
    plan = mentions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("split(" in line or "RLIKE" in line for line in filters)


def test_lines_are_dealt_before_copies_are_removed(spark, lines_df):
    """Reading tasks must not hold the lines of their whole split to compare them."""
    from strata.sources.lines import nonempty_lines

    lines = nonempty_lines(lines_df([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, "")]))
    assert sorted(tuple(r) for r in lines.collect()) == [("a", 1, "x"), ("a", 2, "x")]
    plan = lines._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("HashAggregate") < plan.index("Exchange")

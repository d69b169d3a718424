"""Catalog versions, fork families and word pair scores against plain Python."""

from collections import Counter, defaultdict

import pytest

from strata.operators import catalog as ops
from strata.plans import catalog, text


def test_history(spark, sf0001, tmp_path):
    rows = catalog.catalog_rows(spark, sf0001).where("id IS NOT NULL").collect()
    wanted = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.file, r.line_no)):
        wanted[r.id][r.updated_at] = r.language
    found = defaultdict(dict)
    periods = defaultdict(list)
    for r in catalog.catalog_history(spark, sf0001).collect():
        found[r.id][r.valid_from] = r.language
        periods[r.id].append((r.valid_from, r.valid_to))
    assert found == wanted
    for spans in periods.values():
        spans.sort(key=lambda s: (s[0] is not None, s[0]))
        assert [end for _, end in spans] == [start for start, _ in spans[1:]] + [None]
    table = str(tmp_path / "history")
    first = catalog.catalog_history(spark, sf0001, table)
    assert not first.exceptAll(catalog.catalog_history(spark, sf0001, table)).count()


def test_fork_families(spark):
    # "9" is not in the catalog and still connects "3" and "4"; "5" is its own source.
    current = spark.createDataFrame(
        [("2", "a/x", "1"), ("1", "a/x", None), ("10", "b/y", "2"), ("3", "c/z", "9"), ("4", None, "9"), ("5", "d/w", "5"), (None, "e/v", "1")],
        "id string, repo string, forked_from string",
    )
    totals = spark.createDataFrame([("a/x", 7, 2), ("b/y", 1, 0), ("d/w", 5, 5)], "repo string, n bigint, n_failed bigint")
    found = ops.family_activity(ops.fork_families(current), totals).collect()
    assert {tuple(r) for r in found} == {("1", 3, 8, 2), ("3", 2, 0, 0)}


def test_word_pair_association(spark, sf0001):
    counts = {tuple(r.pair.split(" ")): r.n for r in text.bigram_counts(spark, sf0001).collect()}
    first, second = Counter(), Counter()
    for (a, b), n in counts.items():
        first[a] += n
        second[b] += n
    wanted = {f"{a} {b}": n * sum(counts.values()) / (first[a] * second[b]) for (a, b), n in counts.items() if n >= 5}
    assert wanted and {r.pair: r.lift for r in text.word_pair_association(spark, sf0001).collect()} == pytest.approx(wanted)

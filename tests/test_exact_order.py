"""Ranking by exact cosines, and lookups in an index that exists already."""

import os
import random
from strata.plans import logtables


def test_an_index_serves_many_lookups(spark, sf0001, tmp_path, capsys):
    index = logtables.build_index(spark, sf0001, path=str(tmp_path / "index"))
    before = sorted(os.walk(tmp_path))
    for client in ("crawler-13", "crawler-1", "nobody"):
        found = logtables.index_lookup(spark, sf0001, value=client, index=index)
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in logtables.index_lookup(spark, sf0001, value=client).collect()}
        assert all(r.download_id == client for r in found.collect())
    assert sorted(os.walk(tmp_path)) == before
    found.explain("formatted")
    assert "PartitionFilters: [isnotnull(bucket" in capsys.readouterr().out

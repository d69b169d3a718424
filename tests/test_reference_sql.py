"""Catalog, text and matrix queries against their DuckDB reference SQL."""

import pytest

from strata.plans import text
from strata.plans import text_sql as T

from oracle_util import assert_same


from strata.plans import cluster
from strata.plans import cluster_sql as K

FEATURE_CASES = [
    (cluster.feature_load, K.FEATURE_LOAD),
    (cluster.feature_summary, K.FEATURE_SUMMARY),
    (cluster.kmeans_init, K.KMEANS_INIT),
]


@pytest.mark.parametrize("query,sql", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
def test_feature_query_matches_reference(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
def test_feature_query_matches_reference_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), odd, sql)

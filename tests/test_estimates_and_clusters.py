"""Sketch estimates against exact answers, and lot clusters against a plain union-find."""

from __future__ import annotations

import os

import duckdb
import pytest
from lotledger.operators import graph
from lotledger.plans import jobs

TABLE_SETS = ("sf0.001", "sf0.01", "odd")


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            path = os.path.join(folder, file).replace("'", "''")
            con.execute(f"CREATE VIEW {file[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    yield folder, con
    con.close()


def test_distinct_account_estimates_are_within_five_percent(spark, tables):
    folder, con = tables
    exact = dict(
        ((y, p), n)
        for y, p, n in con.execute(
            """SELECT reading_year, reading_period, count(DISTINCT (cust_no, cust_sequence))
               FROM ub_meter_hist
               WHERE billed = 1 AND reading_year IS NOT NULL AND reading_period IS NOT NULL
               GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r.reading_year, r.reading_period): r.approx_accounts for r in jobs.approx_billed_accounts_by_period(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_lag_quantiles_have_ranks_within_one_percent(spark, tables):
    folder, con = tables
    lags = {}
    for year, lag in con.execute(
        """SELECT reading_year, datediff('day', read_date, CAST(posted_at AS DATE))
           FROM ub_meter_hist WHERE read_date IS NOT NULL"""
    ).fetchall():
        lags.setdefault(year, []).append(lag)
    got = {r.reading_year: r for r in jobs.approx_read_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for year, values in lags.items():
        row = got[year]
        n = len(values)
        assert row.rows == n
        for q, v in ((0.5, row.lag_p50), (0.95, row.lag_p95)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            # Some rank held by the value v lies within 1% of n of q * n.
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n, (year, q, v, below, upto, n)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        for n in group:
            out[n] = (min(group), len(group))
    return out


def _shared_value_edges(pairs):
    by_value = {}
    for node, value in pairs:
        if node is not None and value is not None:
            by_value.setdefault(value, []).append(node)
    for group in by_value.values():
        for other in group[1:]:
            yield group[0], other


def test_lot_device_clusters_match_union_find(spark, tables):
    folder, con = tables
    pairs = con.execute("SELECT lot_no, ub_device_id FROM ub_meter_con WHERE lot_no IS NOT NULL").fetchall()
    nodes = {lot for lot, _ in pairs}
    want = _components(nodes, _shared_value_edges(pairs))
    got = {r.lot_no: (r.cluster_id, r.cluster_size) for r in jobs.lot_device_clusters(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("length", [80, 2000])
def test_a_long_chain_is_one_cluster(spark, length):
    chain = spark.range(length - 1).selectExpr("id as src", "id + 1 as dst")
    rows = graph.connected_components(spark.range(length), chain).groupBy("component").count().collect()
    assert [tuple(r) for r in rows] == [(0, length)]

"""Approximate aggregates against exact counts, and flow PageRank against a
plain power iteration."""

from __future__ import annotations

import math

import numpy as np

from spokeyard import jobs
from spokeyard.functions import sql_rules as R
from tests.oracle import duck

CUR = f"WITH cur AS ({R.CURRENT_TRIPS})"


def test_distinct_riders_by_day_within_tolerance(spark, small_dir):
    got = {r.date: r.riders for r in jobs.approx_distinct_riders_by_day(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute(
        f"{CUR} SELECT CAST(started_at AS DATE), count(DISTINCT rider_id) FROM cur WHERE started_at IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 10 else abs(got[k] - n) <= 0.1 * n


def test_distinct_riders_by_station_within_tolerance(spark, odd_dir):
    got = {r.station_id: r.riders for r in jobs.approx_distinct_riders_by_station(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        f"{CUR} SELECT start_station_id, count(DISTINCT rider_id) FROM cur WHERE start_station_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 10 else abs(got[k] - n) <= 0.1 * n


def test_duration_quantiles_rank_error(spark, odd_dir):
    got = {r.rideable_type: (r.p50, r.p90, r.p99) for r in jobs.approx_duration_quantiles(spark, odd_dir).collect()}
    groups = duck(odd_dir).execute(
        f"{CUR} SELECT rideable_type, list_sort(list(duration)) FROM cur WHERE duration IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {g for g, _ in groups}
    for group, values in groups:
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[group]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_start_stations(spark, small_dir):
    got = {r.station_id: r.trips for r in jobs.approx_heavy_start_stations(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute(
        f"{CUR} SELECT start_station_id, count(*) FROM cur WHERE start_station_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    for station, n in exact.items():
        if n >= 0.02 * total:
            assert station in got
        if n < 0.01 * total:
            assert station not in got
    for station, est in got.items():
        assert abs(est - exact[station]) <= 0.005 * total


def test_flow_rank_matches_power_iteration(spark, odd_dir):
    got = {r.station_id: r for r in jobs.station_rank(spark, odd_dir).collect()}
    edges = duck(odd_dir).execute(
        f"{CUR} SELECT start_station_id, end_station_id, count(*) FROM cur "
        "WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {s: i for i, s in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert set(got) == set(names)
    assert abs(sum(g.flow_rank for g in got.values()) - 1.0) < 1e-8
    for s in names:
        assert abs(got[s].flow_rank - r[idx[s]]) < 1e-8
        assert got[s].out_trips == int(out[idx[s]]) and got[s].in_trips == int(w[:, idx[s]].sum())

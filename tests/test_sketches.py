"""Approximate answers checked against exact answers on the same tables."""

import math

from pyspark.sql import functions as F

from encore.operators import reports
from encore.plans import jobs
from tests.compare import duckdb_result


def test_daily_distinct_users_within_five_percent(spark, folder):
    approx = {r.day: (r.plays, r.approx_users) for r in jobs.approx_daily_distinct_users(spark, folder).collect()}
    exact = duckdb_result(folder, reports.DAILY_ACTIVE_USERS_DUCKDB_SQL)
    assert len(approx) == len(exact)
    for row in exact.itertuples():
        plays, est = approx[row.day.date()]
        assert plays == row.plays
        assert est == int(est)
        assert abs(est - row.active_users) <= 0.05 * row.active_users


def test_play_length_quantile_ranks(spark, folder):
    lengths = sorted(
        r.length for r in jobs.song_plays(spark, folder).where("length IS NOT NULL").select("length").collect()
    )
    n = len(lengths)
    rows = jobs.approx_play_length_quantiles(spark, folder).collect()
    assert sorted(r.q for r in rows) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.value]
        assert ranks, r
        target = math.ceil(r.q * n)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_complete_and_sound(spark, folder):
    plays = jobs.song_plays(spark, folder).where("song IS NOT NULL")
    exact = {(r.song, r.artist): r.c for r in plays.groupBy("song", "artist").agg(F.count("*").alias("c")).collect()}
    n = sum(exact.values())
    got = {(r.song, r.artist): r for r in jobs.approx_heavy_hitter_songs(spark, folder).collect()}
    for pair, c in exact.items():
        if c >= 0.005 * n:
            assert pair in got
    for pair, r in got.items():
        assert exact[pair] >= 0.004 * n
        assert abs(r.approx_plays - exact[pair]) <= 0.05 * exact[pair]
        assert abs(r.share - r.approx_plays / n) < 1e-12


def test_sample_per_level_bounds_and_containment(spark, folder):
    plays = jobs.song_plays(spark, folder).drop("start_time")
    sample = jobs.sample_plays_by_level(spark, folder)
    assert sample.columns == plays.columns
    totals = {r.level: r.c for r in plays.groupBy("level").agg(F.count("*").alias("c")).collect()}
    kept = {r.level: r.c for r in sample.groupBy("level").agg(F.count("*").alias("c")).collect()}
    for level, p in totals.items():
        k = kept.get(level, 0)
        assert abs(k - 0.01 * p) <= 4 * math.sqrt(0.0099 * p) + 1
    assert sample.exceptAll(plays).count() == 0
    again = jobs.sample_plays_by_level(spark, folder)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0

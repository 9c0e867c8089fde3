"""Exact results on a handful of invented rows, invariants across time zones, and plan shape."""

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from encore.operators import dimensions, facts
from encore.plans import jobs
from encore.schemas import EVENT_LOG_SCHEMA, SONG_RECORD_SCHEMA


def _songs(spark):
    # Made-up catalogue rows: an exact repeat, a shared title, an artist with two
    # locations, a missing song id and a missing artist id.
    rows = [
        dict(song_id="SO1", title="Alpha", artist_id="AR1", artist_name="Ana", artist_location="Oslo", year=2001, duration=100.0),
        dict(song_id="SO1", title="Alpha", artist_id="AR1", artist_name="Ana", artist_location="Oslo", year=2001, duration=100.0),
        dict(song_id="SO2", title="Alpha", artist_id="AR2", artist_name="Ben", artist_location="", year=0, duration=200.0),
        dict(song_id="SO3", title="Beta", artist_id="AR1", artist_name="Ana", artist_location="Bergen", year=2001, duration=150.0),
        dict(song_id=None, title="Gamma", artist_id="AR3", artist_name="Cy", year=0, duration=90.0),
        dict(song_id="SO4", title="Delta", artist_id=None, year=1999, duration=80.0),
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SONG_RECORD_SCHEMA.fields) for r in rows], SONG_RECORD_SCHEMA)


def _events(spark):
    # Made-up plays: a repeat, a level change within one second, a cover version, an
    # empty and a NULL user, a title in the wrong case, a page view and a year boundary.
    rows = [
        dict(page="NextSong", userId="1", level="free", song="Alpha", artist="Ana", ts=1546214400100, sessionId=10),
        dict(page="NextSong", userId="1", level="free", song="Alpha", artist="Ana", ts=1546214400100, sessionId=10),
        dict(page="NextSong", userId="1", level="paid", song="Beta", artist="Cover", ts=1546214400900, sessionId=10),
        dict(page="NextSong", userId="", level="free", song="Gamma", artist="Cy", ts=1546128000000, sessionId=11),
        dict(page="NextSong", userId=None, level="free", song="alpha", artist="Ana", ts=1546300800000, sessionId=12),
        dict(page="Home", userId="2", level="free", ts=1546300801000, sessionId=13),
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in EVENT_LOG_SCHEMA.fields) for r in rows], EVENT_LOG_SCHEMA)


def test_dimensions_and_facts_on_invented_rows(spark):
    records, events = _songs(spark), _events(spark)
    plays = dimensions.song_plays(events)
    songs = dimensions.songs_dimension(records)
    assert sorted(r.song_id for r in songs.collect()) == ["SO1", "SO2", "SO3"]
    assert sorted(r.song_id for r in dimensions.songs_dimension_sql(records).collect()) == ["SO1", "SO2", "SO3", "SO4"]
    assert sorted(r.artist_id for r in dimensions.artists_dimension(records).collect()) == ["AR1", "AR1", "AR2", "AR3"]
    assert sorted((r.user_id, r.level) for r in dimensions.users_dimension(plays).collect()) == [
        ("", "free"), ("1", "free"), ("1", "paid")
    ]
    time_rows = sorted(dimensions.time_dimension(plays).collect())
    assert [(str(r.start_time), r.week, r.weekday, r.year) for r in time_rows] == [
        ("2018-12-30 00:00:00", 52, 1, 2018),
        ("2018-12-31 00:00:00", 1, 2, 2018),
        ("2019-01-01 00:00:00", 1, 3, 2019),
    ]
    fact = facts.songplays_fact(plays, songs).collect()
    assert sorted((r.song_id or "-") for r in fact) == ["-", "-", "SO1", "SO1", "SO2", "SO2", "SO3"]
    assert len({r.songplay_id for r in fact}) == len(fact)
    strict = sorted(
        ((r.song_id, r.artist_id) for r in facts.strict_songplays(plays, records).collect()),
        key=lambda pair: tuple("" if x is None else x for x in pair),
    )
    assert strict == [(None, "AR3"), ("SO1", "AR1")]


def test_null_ts_keeps_the_play_out_of_time(spark):
    events = _events(spark).unionByName(
        spark.createDataFrame([("NextSong", "3", "free", "Beta", None)], "page string, userId string, level string, song string, ts long")
        .select(*[F.col(f.name) if f.name in ("page", "userId", "level", "song", "ts") else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_LOG_SCHEMA.fields])
    )
    plays = dimensions.song_plays(events)
    assert plays.where("ts IS NULL AND start_time IS NULL").count() == 1
    assert dimensions.time_dimension(plays).where("start_time IS NULL").count() == 0
    fact = facts.songplays_fact(plays, dimensions.songs_dimension(_songs(spark)))
    assert fact.where("start_time IS NULL AND song_id = 'SO3'").count() == 1


def test_negative_times_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-1500,), (-1000,), (-1,), (0,), (999,), (1000,)], "ts long")
    from encore.functions.calendar import epoch_ms_to_timestamp

    got = [str(r.t) for r in df.select(epoch_ms_to_timestamp("ts").alias("t")).collect()]
    assert got == [
        "1969-12-31 23:59:59", "1969-12-31 23:59:59", "1970-01-01 00:00:00",
        "1970-01-01 00:00:00", "1970-01-01 00:00:00", "1970-01-01 00:00:01",
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Chatham", "America/Sao_Paulo"])
def test_results_do_not_depend_on_the_session_zone(spark, odd_folder, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    baseline = sorted(jobs.event_time_parts(spark, odd_folder).collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert sorted(jobs.event_time_parts(spark, odd_folder).collect()) == baseline
        assert jobs.timestamp_text_roundtrip(spark, odd_folder).where("parsed <> start_time").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_every_fact_second_is_in_time(spark, odd_folder):
    plays = jobs.song_plays(spark, odd_folder)
    fact = facts.songplays_fact(plays, jobs._songs(spark, odd_folder)).where("start_time IS NOT NULL")
    missing = fact.join(dimensions.time_dimension(plays), "start_time", "left_anti").count()
    assert missing == 0


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_play_filter_reaches_the_scan_and_no_python_runs(spark, folder):
    fact = facts.songplays_fact(jobs.song_plays(spark, folder), jobs._songs(spark, folder))
    plan = _plan(fact)
    assert "EqualTo(page,NextSong)" in plan
    for name, df in [("fact", fact), ("time", dimensions.time_dimension(jobs.song_plays(spark, folder)))]:
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name

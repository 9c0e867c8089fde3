"""Reports over the log and the fact, against DuckDB statements of the same results."""

import pytest

from encore.operators import facts, reports
from encore.operators.dimensions import song_plays
from encore.plans import jobs
from encore.schemas import EVENT_LOG_SCHEMA, SONG_RECORD_SCHEMA, SONGS_SCHEMA
from tests.compare import assert_same_rows

CASES = [
    ("top_songs", jobs.top_songs, reports.TOP_SONGS_DUCKDB_SQL),
    ("top_artists", jobs.top_artists, reports.TOP_ARTISTS_DUCKDB_SQL),
    ("plays_by_hour", jobs.plays_by_hour, reports.PLAYS_BY_HOUR_DUCKDB_SQL),
    ("weekday_hour_plays", jobs.weekday_hour_plays, reports.WEEKDAY_HOUR_PLAYS_DUCKDB_SQL),
    ("daily_active_users", jobs.daily_active_users, reports.DAILY_ACTIVE_USERS_DUCKDB_SQL),
    ("plays_by_level_month", jobs.plays_by_level_month, reports.PLAYS_BY_LEVEL_MONTH_DUCKDB_SQL),
    ("listening_time_per_user", jobs.listening_time_per_user, reports.LISTENING_TIME_PER_USER_DUCKDB_SQL),
    ("plays_by_user_location", jobs.plays_by_user_location, reports.PLAYS_BY_USER_LOCATION_DUCKDB_SQL),
    ("user_agent_platforms", jobs.user_agent_platforms, reports.USER_AGENT_PLATFORMS_DUCKDB_SQL),
    ("page_counts_by_day", jobs.page_counts_by_day, reports.PAGE_COUNTS_BY_DAY_DUCKDB_SQL),
    ("error_rate_by_day", jobs.error_rate_by_day, reports.ERROR_RATE_BY_DAY_DUCKDB_SQL),
    ("user_activity_summary", jobs.user_activity_summary, reports.USER_ACTIVITY_SUMMARY_DUCKDB_SQL),
    ("user_sessions", jobs.user_sessions, reports.USER_SESSIONS_DUCKDB_SQL),
    ("user_latest_level", jobs.user_latest_level, reports.USER_LATEST_LEVEL_DUCKDB_SQL),
    ("event_time_parts", jobs.event_time_parts, reports.EVENT_TIME_PARTS_DUCKDB_SQL),
    ("timestamp_text_roundtrip", jobs.timestamp_text_roundtrip, reports.TIMESTAMP_TEXT_ROUNDTRIP_DUCKDB_SQL),
    ("late_arrivals_report", jobs.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_DUCKDB_SQL),
    ("event_dedup", jobs.event_dedup, reports.EVENT_DEDUP_DUCKDB_SQL),
    ("title_match_rate", jobs.title_match_rate, reports.TITLE_MATCH_RATE_DUCKDB_SQL),
    ("unmatched_play_titles", jobs.unmatched_play_titles, reports.UNMATCHED_PLAY_TITLES_DUCKDB_SQL),
    ("artist_listeners_by_month", jobs.artist_listeners_by_month, reports.ARTIST_LISTENERS_BY_MONTH_DUCKDB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, odd_folder, name, job, sql):
    for where in (folder, odd_folder):
        assert_same_rows(job(spark, where), where, sql)


def test_preview_time_in_order(spark, folder):
    assert_same_rows(jobs.preview_time(spark, folder), folder, reports.PREVIEW_TIME_DUCKDB_SQL, ordered=True)


def test_text_roundtrip_law(spark, folder):
    rows = jobs.timestamp_text_roundtrip(spark, folder).where("parsed <> start_time OR parsed IS NULL").count()
    assert rows == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_sought_after_the_shuffle_only(spark):
    events = spark.createDataFrame([], EVENT_LOG_SCHEMA)
    plan = _plan(reports.event_dedup(events))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    plan = _plan(facts.strict_songplays(song_plays(events), spark.createDataFrame([], SONG_RECORD_SCHEMA)))
    assert "Aggregate" not in plan.split("Exchange")[1].split("Join")[0]


def test_unmatched_titles_are_grouped_after_the_shuffle_only(spark):
    plays = song_plays(spark.createDataFrame([], EVENT_LOG_SCHEMA))
    plan = _plan(reports.unmatched_play_titles(plays, spark.createDataFrame([], SONGS_SCHEMA)))
    assert "Aggregate" not in plan.split("REPARTITION_BY_COL")[1].split("Join")[0]

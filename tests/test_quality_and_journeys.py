"""Quality checks, user journeys and monthly charts against DuckDB statements."""

import pytest

from encore.operators import journeys, quality
from encore.plans import jobs
from tests.compare import assert_same_rows

CASES = [
    ("catalogue_quality_report", jobs.catalogue_quality_report, quality.CATALOGUE_QUALITY_REPORT_DUCKDB_SQL),
    ("event_log_validation", jobs.event_log_validation, quality.EVENT_LOG_VALIDATION_DUCKDB_SQL),
    ("artists_with_conflicting_attributes", jobs.artists_with_conflicting_attributes,
     quality.ARTISTS_WITH_CONFLICTING_ATTRIBUTES_DUCKDB_SQL),
    ("users_with_conflicting_attributes", jobs.users_with_conflicting_attributes,
     quality.USERS_WITH_CONFLICTING_ATTRIBUTES_DUCKDB_SQL),
    ("profile_columns", jobs.profile_columns, quality.PROFILE_COLUMNS_DUCKDB_SQL),
    ("upgrade_funnel", jobs.upgrade_funnel, journeys.UPGRADE_FUNNEL_DUCKDB_SQL),
    ("churned_users", jobs.churned_users, journeys.CHURNED_USERS_DUCKDB_SQL),
    ("registration_cohort_retention", jobs.registration_cohort_retention,
     journeys.REGISTRATION_COHORT_RETENTION_DUCKDB_SQL),
    ("guest_conversion", jobs.guest_conversion, journeys.GUEST_CONVERSION_DUCKDB_SQL),
    ("session_length_stats", jobs.session_length_stats, journeys.SESSION_LENGTH_STATS_DUCKDB_SQL),
    ("top_songs_per_month", jobs.top_songs_per_month, journeys.TOP_SONGS_PER_MONTH_DUCKDB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, odd_folder, name, job, sql):
    for where in (folder, odd_folder):
        assert_same_rows(job(spark, where), where, sql)


def test_top_k_with_ties_small_buckets(spark):
    """Splitting groups into buckets never changes which rows rank in the top k."""
    rows = [("m", f"s{i}", v) for i, v in enumerate([9, 9, 7, 7, 7, 5, 5, 3, 1, 1, 1, 9])]
    df = spark.createDataFrame(rows, "g string, key string, v long")
    for buckets in (1, 2, 3, 64):
        got = sorted(
            (r.key, r.rank) for r in journeys.top_k_with_ties(df, ["g"], "key", "v", 5, buckets).collect()
        )
        assert got == sorted([("s0", 1), ("s1", 1), ("s11", 1), ("s2", 4), ("s3", 4), ("s4", 4)])


def test_session_lengths_without_user_sessions(spark):
    guests = spark.createDataFrame([(1, "", "NextSong")], "sessionId long, userId string, page string")  # made up
    for events in (guests, guests.limit(0)):
        assert [tuple(r) for r in journeys.session_length_stats(events).collect()] == [(0, None, None, None, None, None)]

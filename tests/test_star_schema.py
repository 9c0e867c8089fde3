"""The plays, dimensions and facts against DuckDB statements of the same results."""

import pytest

from encore.operators import dimensions, facts
from encore.plans import jobs
from tests.compare import assert_same_rows

CASES = [
    ("song_plays", jobs.song_plays, dimensions.SONG_PLAYS_DUCKDB_SQL),
    ("dim_songs", jobs.dim_songs, dimensions.SONGS_DIMENSION_DUCKDB_SQL),
    ("dim_songs_sql", jobs.dim_songs_sql, dimensions.SONGS_DIMENSION_WITH_NULL_ARTIST_DUCKDB_SQL),
    ("dim_artists", jobs.dim_artists, dimensions.ARTISTS_DIMENSION_DUCKDB_SQL),
    ("dim_artists_sql", jobs.dim_artists_sql, dimensions.ARTISTS_DIMENSION_DUCKDB_SQL),
    ("dim_users", jobs.dim_users, dimensions.USERS_DIMENSION_DUCKDB_SQL),
    ("dim_users_sql", jobs.dim_users_sql, dimensions.USERS_DIMENSION_DUCKDB_SQL),
    ("dim_time", jobs.dim_time, dimensions.TIME_DIMENSION_DUCKDB_SQL),
    ("fact_songplays_strict", jobs.fact_songplays_strict, facts.STRICT_SONGPLAYS_DUCKDB_SQL),
    ("fact_songplays_normalized_match", jobs.fact_songplays_normalized_match, facts.NORMALIZED_TITLE_FACT_DUCKDB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, odd_folder, name, job, sql):
    for where in (folder, odd_folder):
        assert_same_rows(job(spark, where), where, sql)


def test_time_sql_is_ordered(spark, folder):
    assert_same_rows(jobs.dim_time_sql(spark, folder), folder, dimensions.TIME_DIMENSION_DUCKDB_SQL, ordered=True)


def test_fact_songplays(spark, folder, odd_folder):
    for where in (folder, odd_folder):
        fact = jobs.fact_songplays(spark, where)
        assert_same_rows(fact.drop("songplay_id"), where, facts.RESOLVED_PLAYS_DUCKDB_SQL)
        ids = fact.selectExpr("count(*) AS n", "count(DISTINCT songplay_id) AS d", "count(songplay_id) AS nn").first()
        assert ids.n == ids.d == ids.nn

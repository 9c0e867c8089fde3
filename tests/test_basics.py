"""Building-block jobs against DuckDB statements of the same results."""

import pytest

from encore.operators import basics, dimensions, facts, reports
from encore.plans import jobs
from tests.compare import assert_same_rows

CASES = [
    ("scan_parquet_partitioned", jobs.scan_parquet_partitioned, dimensions.TIME_DIMENSION_DUCKDB_SQL),
    ("sink_parquet_overwrite", jobs.sink_parquet_overwrite, dimensions.ARTISTS_DIMENSION_DUCKDB_SQL),
    ("sink_parquet_partitioned", jobs.sink_parquet_partitioned, basics.PLAYS_WITH_MONTH_DUCKDB_SQL),
    ("sql_over_views", jobs.sql_over_views, basics.FILTER_SONG_PLAYS_DUCKDB_SQL),
    ("project_columns", jobs.project_columns, basics.PROJECT_COLUMNS_DUCKDB_SQL),
    ("project_rename", jobs.project_rename, basics.PROJECT_RENAME_DUCKDB_SQL),
    ("derive_columns", jobs.derive_columns, facts.RESOLVED_PLAYS_DUCKDB_SQL),
    ("filter_song_plays", jobs.filter_song_plays, basics.FILTER_SONG_PLAYS_DUCKDB_SQL),
    ("filter_not_null", jobs.filter_not_null, basics.FILTER_NOT_NULL_DUCKDB_SQL),
    ("drop_null_keys", jobs.drop_null_keys, basics.DROP_NULL_KEYS_DUCKDB_SQL),
    ("join_left_title", jobs.join_left_title, basics.JOIN_LEFT_TITLE_DUCKDB_SQL),
    ("join_inner_title_artist", jobs.join_inner_title_artist, basics.JOIN_INNER_TITLE_ARTIST_DUCKDB_SQL),
    ("distinct_rows", jobs.distinct_rows, basics.DISTINCT_ROWS_DUCKDB_SQL),
    ("row_counts", jobs.row_counts, basics.ROW_COUNTS_DUCKDB_SQL),
    ("epoch_ms_to_timestamp", jobs.epoch_ms_to_timestamp, basics.EPOCH_MS_TO_TIMESTAMP_DUCKDB_SQL),
    ("surrogate_key", jobs.surrogate_key, basics.SURROGATE_KEY_DUCKDB_SQL),
    ("extract_date_parts", jobs.extract_date_parts, dimensions.TIME_DIMENSION_DUCKDB_SQL),
    ("scalar_udf_timestamp", jobs.scalar_udf_timestamp, basics.EPOCH_MS_TO_TIMESTAMP_DUCKDB_SQL),
    ("insert_select_songplays", jobs.insert_select_songplays, basics.INSERTED_STRICT_SONGPLAYS_DUCKDB_SQL),
    ("read_stored_songs", jobs.read_stored_songs, basics.STORED_SONGS_READ_BACK_DUCKDB_SQL),
    ("etl_song_data", jobs.etl_song_data, basics.SONG_TABLE_COUNTS_DUCKDB_SQL),
] + [
    (f"date_{field}", getattr(jobs, f"date_{field}"), basics.date_field_duckdb_sql(field, expr))
    for field, expr in basics.DATE_FIELD_DUCKDB_EXPRESSIONS.items()
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, odd_folder, name, job, sql):
    for where in (folder, odd_folder):
        assert_same_rows(job(spark, where), where, sql)


def test_sorted_and_previewed_in_order(spark, folder):
    assert_same_rows(jobs.sort_by_time(spark, folder), folder, dimensions.TIME_DIMENSION_DUCKDB_SQL, ordered=True)
    preview_sql = reports.PREVIEW_TIME_DUCKDB_SQL.replace(
        "SELECT CAST(row_number() OVER (ORDER BY start_time) AS INTEGER) AS rank, ", "SELECT "
    )
    assert_same_rows(jobs.preview_rows(spark, folder), folder, preview_sql, ordered=True)


MORE = [
    ("etl_log_data", jobs.etl_log_data, basics.LOG_TABLE_COUNTS_DUCKDB_SQL),
    ("stream_plays_per_minute", jobs.stream_plays_per_minute, basics.PLAYS_PER_MINUTE_DUCKDB_SQL),
    ("compact_songs_table", jobs.compact_songs_table, dimensions.SONGS_DIMENSION_DUCKDB_SQL),
    ("artist_coplay_pairs", jobs.artist_coplay_pairs, basics.ARTIST_COPLAY_PAIRS_DUCKDB_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_duckdb(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)

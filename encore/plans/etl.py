"""Batch ETL: the song catalogue and the event log into a five-table Parquet star schema.

``etl_song_data`` stores songs (partitioned by year, artist_id) and artists;
``etl_log_data`` stores users, time (partitioned by year, month, sorted by
start_time inside each partition) and songplays (partitioned by year, month),
resolving plays against the songs table read back from storage;
``etl_star_schema`` runs both and reports row counts read from the stored tables.

Every write replaces its table whole (static overwrite, whatever the session's
partition-overwrite setting), so a rerun on the same input stores the same rows
and a failed run is repaired by the next successful one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dimensions import (
    artists_dimension,
    song_plays,
    songs_dimension,
    time_dimension,
    users_dimension,
)
from encore.operators.facts import FACT_COLUMNS, resolved_plays
from encore.operators.play_reports import reported_plays_fact
from encore.schemas import (
    ARTISTS_SCHEMA,
    EVENT_LOG_SCHEMA,
    SONG_RECORD_SCHEMA,
    SONGPLAYS_PARTITIONS,
    SONGPLAYS_SCHEMA,
    SONGS_PARTITIONS,
    SONGS_SCHEMA,
    TIME_PARTITIONS,
    TIME_SCHEMA,
    USERS_SCHEMA,
)
from encore.sources.tables import count_rows, read_table, write_table
from encore.sources.versions import live_path

SONGS = "songs"
ARTISTS = "artists"
USERS = "users"
TIME = "time"
SONGPLAYS = "songplays"
PLAY_REPORTS = "play_reports"


def read_input(spark: SparkSession, path: str, schema, input_format: str = "parquet") -> DataFrame:
    """Read an input with its declared schema: parsed Parquet rows or raw JSON Lines files.

    JSON paths may be globs over nested directories (one object per file works too).
    No inference pass is made in either case. A JSON text that does not fit the schema
    stops the load; ``encore.plans.raw_load`` sets such texts aside instead.
    """
    if input_format == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return spark.read.schema(schema).parquet(path)


def store_songs(songs: DataFrame, path: str) -> None:
    """Store the songs table partitioned by year, then artist_id, one file per directory."""
    write_table(songs, path, SONGS_PARTITIONS, one_task_per_directory=True)


def store_time(time_rows: DataFrame, path: str) -> None:
    """Store the time table partitioned by year and month, rows sorted by start_time in each partition.

    Rows are range-partitioned on start_time, so every task holds one contiguous
    stretch of time; sorting on (year, month, start_time) inside each task then
    satisfies the writer's own ordering, so it adds no unstable sort of its own.
    """
    arranged = time_rows.repartitionByRange("start_time")
    write_table(arranged, path, TIME_PARTITIONS, sort_within=["year", "month", "start_time"])


def store_songplays(fact: DataFrame, path: str) -> None:
    """Store the songplays fact partitioned by year and month, with a unique songplay_id.

    The ids are given after the last shuffle, by the task that writes a row. So a task
    that runs again, on an executor that replaces a lost one, cannot give ids of another.
    """
    arranged = fact.select(*FACT_COLUMNS).hint("rebalance", *SONGPLAYS_PARTITIONS)
    rows = arranged.select(F.monotonically_increasing_id().alias("songplay_id"), "*")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*SONGPLAYS_PARTITIONS).parquet(path)


def read_songs_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored songs table as the join catalogue.

    Songs never have a NULL artist_id, so a NULL read back from a partition
    directory can only be an artist_id of '' (Hive-style paths cannot hold an empty
    value); it is restored here.
    """
    songs = read_table(spark, path, SONGS_SCHEMA, SONGS_PARTITIONS)
    return songs.withColumn("artist_id", F.coalesce(F.col("artist_id"), F.lit("")))


def store_song_tables(spark: SparkSession, records: DataFrame, output_root: str) -> DataFrame:
    """Store and count the songs and artists tables of a catalogue."""
    songs_path, artists_path = (live_path(spark, output_root, name) for name in (SONGS, ARTISTS))
    store_songs(songs_dimension(records), songs_path)
    write_table(artists_dimension(records), artists_path)
    return count_rows(read_table(spark, songs_path, SONGS_SCHEMA, SONGS_PARTITIONS), SONGS).unionByName(
        count_rows(read_table(spark, artists_path, ARTISTS_SCHEMA), ARTISTS)
    )


def store_log_tables(spark: SparkSession, events: DataFrame, output_root: str) -> DataFrame:
    """Store and count users, time and songplays, resolved against the stored songs table.

    Spark broadcasts the songs where they are small, and otherwise joins by title with the
    plays of very popular titles split over tasks.
    """
    plays = song_plays(events)
    users_path, time_path, songplays_path = (live_path(spark, output_root, name) for name in (USERS, TIME, SONGPLAYS))
    write_table(users_dimension(plays), users_path)
    store_time(time_dimension(plays), time_path)
    songs = read_songs_table(spark, live_path(spark, output_root, SONGS))
    store_songplays(resolved_plays(plays, songs), songplays_path)
    return (
        count_rows(read_table(spark, users_path, USERS_SCHEMA), USERS)
        .unionByName(count_rows(read_table(spark, time_path, TIME_SCHEMA), TIME))
        .unionByName(count_rows(read_table(spark, songplays_path, SONGPLAYS_SCHEMA), SONGPLAYS))
    )


def etl_song_data(spark: SparkSession, song_input: str, output_root: str, input_format: str = "parquet") -> DataFrame:
    """Load the catalogue; store and count the songs and artists tables."""
    return store_song_tables(spark, read_input(spark, song_input, SONG_RECORD_SCHEMA, input_format), output_root)


def etl_log_data(spark: SparkSession, event_input: str, output_root: str, input_format: str = "parquet") -> DataFrame:
    """Load the log; store users, time and songplays (resolved against the stored songs table)."""
    return store_log_tables(spark, read_input(spark, event_input, EVENT_LOG_SCHEMA, input_format), output_root)


def etl_star_schema(
    spark: SparkSession, song_input: str, event_input: str, output_root: str, input_format: str = "parquet"
) -> DataFrame:
    """Full refresh of all five tables: songs and artists first, then the log tables; stored row counts."""
    song_counts = etl_song_data(spark, song_input, output_root, input_format)
    log_counts = etl_log_data(spark, event_input, output_root, input_format)
    return song_counts.unionByName(log_counts)


def etl_play_reports(
    spark: SparkSession, listens: DataFrame, events: DataFrame, song_records: DataFrame, output_root: str, partitions: int | None = None
) -> DataFrame:
    """Load the plays that players reported as a second fact table, partitioned by year and month, and read it back."""
    fact = reported_plays_fact(listens, events, song_records, partitions)
    path = live_path(spark, output_root, PLAY_REPORTS)
    write_table(fact, path, SONGPLAYS_PARTITIONS)
    return read_table(spark, path, fact.schema)

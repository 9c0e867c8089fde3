"""Ready-to-run jobs over a folder holding the app's tables.

Each job takes a SparkSession and the folder that holds ``song_records``,
``event_log``, ``log_lines`` and ``song_files`` as Parquet, and returns a lazy
DataFrame. Jobs that store tables write them under a fresh folder inside the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they read back from storage.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import calendar
from encore.operators import basics, concurrency, facts, graph, journeys, models, privacy, quality, reports, sessions, sketches, stored_schema
from encore.operators import dimensions as dims
from encore.plans import etl
from encore.schemas import (
    ARTISTS_SCHEMA,
    EVENT_SCHEMA,
    SONG_RECORD_SCHEMA,
    SONGS_SCHEMA,
    TIME_SCHEMA,
    USERS_SCHEMA,
    struct_of,
)
from encore.sources import raw_json
from encore.sources.tables import (
    fresh_location,
    load_event_log,
    load_song_records,
    read_table,
    table_path,
    write_table,
)
from encore.sources.versions import read_live


JANUARY_2027_MS = 1_798_761_600_000


def song_records_path(folder: str) -> str:
    return folder.rstrip("/") + "/song_records.parquet"


def event_log_path(folder: str) -> str:
    return folder.rstrip("/") + "/event_log.parquet"


def log_lines_path(folder: str) -> str:
    return folder.rstrip("/") + "/log_lines.parquet"


def song_files_path(folder: str) -> str:
    return folder.rstrip("/") + "/song_files.parquet"


def catalogue_files_path(folder: str) -> str:
    return folder.rstrip("/") + "/catalogue_files.parquet"


def _records(spark, folder):
    return load_song_records(spark, song_records_path(folder))


def _events(spark, folder):
    return load_event_log(spark, event_log_path(folder))


def _plays(spark, folder):
    return dims.song_plays(_events(spark, folder))


def _songs(spark, folder):
    return dims.songs_dimension(_records(spark, folder))


def dims_schema(name: str):
    """Declared schema of the stored artists or users table."""
    return {"artists": ARTISTS_SCHEMA, "users": USERS_SCHEMA}[name]


# --- plays and dimensions -----------------------------------------------------------


def song_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play events with their whole-second start_time."""
    return _plays(spark, folder)


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension, stored partitioned by year and artist_id, read back."""
    path = table_path(fresh_location(spark, "songs"), etl.SONGS)
    etl.store_songs(_songs(spark, folder), path)
    return etl.read_songs_table(spark, path)


def dim_songs_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension as one SQL query over a catalogue view; NULL artist ids kept."""
    return dims.songs_dimension_sql(_records(spark, folder))


def dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension, stored without partitions, read back."""
    path = table_path(fresh_location(spark, "artists"), etl.ARTISTS)
    write_table(dims.artists_dimension(_records(spark, folder)), path)
    return read_table(spark, path, dims_schema("artists"))


def dim_artists_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension as one SQL query over a catalogue view."""
    return dims.artists_dimension_sql(_records(spark, folder))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users dimension, stored without partitions, read back."""
    path = table_path(fresh_location(spark, "users"), etl.USERS)
    write_table(dims.users_dimension(_plays(spark, folder)), path)
    return read_table(spark, path, dims_schema("users"))


def dim_users_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Users dimension as one SQL query over a view of the plays."""
    return dims.users_dimension_sql(_plays(spark, folder))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension, stored partitioned by year and month and sorted by start_time, read back."""
    path = table_path(fresh_location(spark, "time"), etl.TIME)
    etl.store_time(dims.time_dimension(_plays(spark, folder)), path)
    return read_table(spark, path, TIME_SCHEMA)


def dim_time_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension as one SQL query over a view of the plays, ordered by start_time."""
    return dims.time_dimension_sql(_plays(spark, folder))


# --- facts --------------------------------------------------------------------------


def fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play fact with songplay_id, stored partitioned by year and month, read back."""
    path = table_path(fresh_location(spark, "songplays"), etl.SONGPLAYS)
    etl.store_songplays(facts.resolved_plays(_plays(spark, folder), _songs(spark, folder)), path)
    return read_table(spark, path, etl.SONGPLAYS_SCHEMA)


def fact_songplays_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Plays matching a raw catalogue record on both title and artist name, deduplicated."""
    return facts.strict_songplays(_plays(spark, folder), _records(spark, folder))


def fact_songplays_normalized_match(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play fact resolved on case- and space-normalised titles."""
    return facts.normalized_title_fact(_plays(spark, folder), _songs(spark, folder))


# --- pipelines ----------------------------------------------------------------------


def etl_song_data(spark: SparkSession, folder: str) -> DataFrame:
    """Store songs and artists under a fresh output root; their stored row counts."""
    return etl.etl_song_data(spark, song_records_path(folder), fresh_location(spark, "star"))


def etl_log_data(spark: SparkSession, folder: str) -> DataFrame:
    """Store songs first (the log tables resolve against them), then users, time and songplays."""
    root = fresh_location(spark, "star")
    etl.etl_song_data(spark, song_records_path(folder), root)
    return etl.etl_log_data(spark, event_log_path(folder), root)


def etl_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of all five tables under a fresh output root; stored row counts."""
    return etl.etl_star_schema(spark, song_records_path(folder), event_log_path(folder), fresh_location(spark, "star"))


def read_stored_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the songs table, then read it back with its declared schema and column order."""
    root = fresh_location(spark, "star")
    etl.store_songs(_songs(spark, folder), table_path(root, etl.SONGS))
    return read_table(spark, table_path(root, etl.SONGS), SONGS_SCHEMA, etl.SONGS_PARTITIONS)



# --- reports ------------------------------------------------------------------------


def _fact(spark, folder):
    return facts.resolved_plays(_plays(spark, folder), _songs(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty songs with the most fact rows, with distinct listeners."""
    return reports.top_by_plays(_fact(spark, folder), "song_id", 20)


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty artists with the most fact rows, with distinct listeners."""
    return reports.top_by_plays(_fact(spark, folder), "artist_id", 20)


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per UTC hour of day."""
    return reports.plays_by_hour(_plays(spark, folder))


def weekday_hour_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per weekday and hour."""
    return reports.weekday_hour_plays(_plays(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct active and paying users per UTC day."""
    return reports.daily_active_users(_plays(spark, folder))


def plays_by_level_month(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and hours per month and level."""
    return reports.plays_by_level_month(_plays(spark, folder))


def listening_time_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user plays, listening time and play-time range."""
    return reports.listening_time_per_user(_plays(spark, folder))


def plays_by_user_location(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and paid share per user location."""
    return reports.plays_by_user_location(_plays(spark, folder))


def user_agent_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Events, plays and users per client platform."""
    return reports.user_agent_platforms(_events(spark, folder))


def page_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events and users per UTC day and page."""
    return reports.page_counts_by_day(_events(spark, folder))


def error_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and redirected requests per UTC day."""
    return reports.error_rate_by_day(_events(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One activity profile row per user."""
    return reports.user_activity_summary(_events(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per app session."""
    return reports.user_sessions(_events(spark, folder))


def user_latest_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's level and profile from their latest event."""
    return reports.user_latest_level(_events(spark, folder))


def event_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time with its whole-second timestamp and calendar parts."""
    return reports.event_time_parts(_events(spark, folder))


def timestamp_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Each play second written as text and parsed back."""
    return reports.timestamp_text_roundtrip(_plays(spark, folder))


def preview_time(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest rows of the time dimension."""
    return reports.preview_time(dims.time_dimension(_plays(spark, folder)), 5)


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arriving events per daily file."""
    return reports.late_arrivals_report(_events(spark, folder))


def event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events at their earliest arrival day, with their copies."""
    return reports.event_dedup(_events(spark, folder))


def title_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of plays whose title finds a catalogue song."""
    return reports.title_match_rate(_plays(spark, folder), _songs(spark, folder))


def unmatched_play_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Played titles that find no catalogue song."""
    return reports.unmatched_play_titles(_plays(spark, folder), _songs(spark, folder))


# --- quality, journeys and sketches -------------------------------------------------


def catalogue_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing keys, placeholders, repeats and conflicts in the catalogue."""
    return quality.catalogue_quality_report(_records(spark, folder))


def event_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each rule the star schema relies on."""
    return quality.event_log_validation(_events(spark, folder))


def artists_with_conflicting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Artists with several rows in the artists dimension."""
    return quality.artists_with_conflicting_attributes(dims.artists_dimension(_records(spark, folder)))


def users_with_conflicting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Users with several rows in the users dimension."""
    return quality.users_with_conflicting_attributes(dims.users_dimension(_plays(spark, folder)))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of every numeric input column."""
    return quality.profile_columns(
        _records(spark, folder), "song_records", quality.SONG_RECORD_NUMERIC_COLUMNS
    ).unionByName(quality.profile_columns(_events(spark, folder), "event_log", quality.EVENT_LOG_NUMERIC_COLUMNS))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users at each step from free towards paying."""
    return journeys.upgrade_funnel(_events(spark, folder))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who cancelled, with their listening before and activity after."""
    return journeys.churned_users(_events(spark, folder))


def registration_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active users per registration cohort and month."""
    return journeys.registration_cohort_retention(_events(spark, folder))


def guest_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Guest sessions and registrations per day."""
    return journeys.guest_conversion(_events(spark, folder))


def session_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and percentiles of plays per user session."""
    return journeys.session_length_stats(_events(spark, folder))


def top_songs_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played songs of each month, ties kept."""
    return journeys.top_songs_per_month(_fact(spark, folder), 5)


def approx_daily_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays with an approximate count of distinct users."""
    return sketches.approx_daily_distinct_users(_plays(spark, folder))


def approx_play_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of played song length."""
    return sketches.approx_play_length_quantiles(_plays(spark, folder))


def approx_heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs holding at least half a percent of all plays."""
    return sketches.heavy_hitter_songs(_plays(spark, folder), 0.005)


def sample_plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent sample of plays, independent within every level."""
    return sketches.sample_plays_by_level(dims.song_plays(_events(spark, folder)).drop("start_time"), 0.01, 42)


# --- raw JSON -----------------------------------------------------------------------

LINE_KEYS = ["file_name", "line_no"]


LINE_KEY_SCHEMA = struct_of([("file_name", T.StringType()), ("line_no", T.LongType())])
PATH_KEY_SCHEMA = struct_of([("path", T.StringType())])


def _stored_log_lines(spark, folder):
    path = table_path(fresh_location(spark, "log-lines"), "parsed_lines")
    lines = spark.read.parquet(log_lines_path(folder))
    raw_json.store_parsed(raw_json.parse_strict(lines, "line", EVENT_SCHEMA, LINE_KEYS), path)
    return path


def _stored_song_files(spark, files_path):
    path = table_path(fresh_location(spark, "song-files"), "parsed_files")
    files = spark.read.parquet(files_path)
    raw_json.store_parsed(raw_json.parse_strict(files, "body", SONG_RECORD_SCHEMA, ["path"]), path)
    return path


def scan_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw log lines strictly into a stored events table and quarantine; return the events."""
    return raw_json.read_parsed(spark, _stored_log_lines(spark, folder), LINE_KEY_SCHEMA, EVENT_SCHEMA)


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines that are not valid events under the declared schema (the stored quarantine)."""
    return raw_json.read_quarantine(spark, _stored_log_lines(spark, folder), LINE_KEY_SCHEMA, "line")


def scan_json_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw catalogue files strictly into a stored songs table and quarantine; return the songs."""
    return raw_json.read_parsed(spark, _stored_song_files(spark, song_files_path(folder)), PATH_KEY_SCHEMA, SONG_RECORD_SCHEMA)


def infer_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The schema implied by all raw log lines and all raw song files, one row per field."""
    lines = spark.read.parquet(log_lines_path(folder))
    files = spark.read.parquet(song_files_path(folder))
    return raw_json.field_kinds(lines, "line", "log_lines").unionByName(
        raw_json.field_kinds(files, "body", "song_files")
    )


# --- stored-table maintenance ---------------------------------------------------------


def insert_select_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty songplays table, append the strict rows by column-listed INSERT, return its content."""
    from encore.plans import maintenance

    name = f"songplays_{uuid.uuid4().hex}"
    maintenance.create_songplays_table(spark, name, table_path(fresh_location(spark, "insert"), etl.SONGPLAYS))
    maintenance.insert_strict_songplays(spark, name, facts.strict_songplays(_plays(spark, folder), _records(spark, folder)))
    return spark.table(name)


def songplays_month_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema, then rebuild only December 2026 of songplays; return that partition."""
    from encore.plans import maintenance

    root = fresh_location(spark, "star")
    etl.etl_star_schema(spark, song_records_path(folder), event_log_path(folder), root)
    path = table_path(root, etl.SONGPLAYS)
    songs = etl.read_songs_table(spark, table_path(root, etl.SONGS))
    maintenance.rebuild_songplays_month(spark, _events(spark, folder), songs, path, 2026, 12)
    stored = read_table(spark, path, etl.SONGPLAYS_SCHEMA)
    return stored.where((F.col("year") == 2026) & (F.col("month") == 12)).drop("songplay_id")


def compact_songs_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the songs table, compact it in place, and return its rows read back."""
    from encore.plans import maintenance

    root = fresh_location(spark, "star")
    etl.etl_song_data(spark, song_records_path(folder), root)
    maintenance.compact_songs_table(spark, root)
    return maintenance.read_compacted_songs(spark, root).withColumn("artist_id", F.coalesce("artist_id", F.lit("")))


def etl_incremental_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the catalogue, then load the log one daily file at a time; stored row counts."""
    from encore.plans import incremental

    root = fresh_location(spark, "daily")
    etl.etl_song_data(spark, song_records_path(folder), root)
    return incremental.load_daily(spark, event_log_path(folder), root)


def etl_star_schema_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tables from raw catalogue files and log lines; counts of stored and rejected records."""
    from encore.plans import raw_load

    files, lines = spark.read.parquet(catalogue_files_path(folder)), spark.read.parquet(log_lines_path(folder))
    return raw_load.load_raw(spark, files, lines, fresh_location(spark, "star"))


def etl_daily_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw catalogue, then the raw daily log files one by one; all stored plays without their ids."""
    from encore.plans import raw_load

    root = fresh_location(spark, "files")
    raw_load.load_catalogue(spark, spark.read.parquet(catalogue_files_path(folder)), root)
    return raw_load.load_daily_files(spark, spark.read.parquet(log_lines_path(folder)), root).drop("songplay_id")


def erase_cancelled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema, then remove all users who cancelled; row counts before and after."""
    from encore.plans import upkeep

    root = _star_schema(spark, folder)
    return upkeep.erase_users(spark, root, upkeep.cancelled_users(_events(spark, folder)))


def etl_catalogue_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema without the songs of unknown year, then merge these as a new delivery."""
    from encore.plans import upkeep

    root, records = fresh_location(spark, "star"), _records(spark, folder)
    new = F.coalesce(F.col("year") == 0, F.lit(False))
    etl.store_song_tables(spark, records.where(~new), root)
    etl.store_log_tables(spark, _events(spark, folder), root)
    return upkeep.update_catalogue(spark, root, records.where(new), _events(spark, folder))


def etl_keyed_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store a star schema with unique keys and return its songplays: each play once, with its most likely song."""
    from encore.plans import keyed

    root = fresh_location(spark, "keyed")
    keyed.load_keyed_star_schema(spark, _records(spark, folder), _events(spark, folder), root)
    return _stored_tables(spark, root)[etl.SONGPLAYS].drop("songplay_id")


def _listens(spark, folder):
    return spark.read.parquet(table_path(folder, "listens.parquet"))


def etl_play_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the plays that players reported, with their artists and the levels of their users at the time."""
    inputs = _listens(spark, folder), _events(spark, folder), _records(spark, folder)
    return etl.etl_play_reports(spark, *inputs, fresh_location(spark, "reports"), _log_partitions(spark, folder))


def publish_anonymous_plays(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Song plays under pseudonyms. Without a ``secret`` to keep them alike between runs, each run has new ones."""
    return privacy.anonymous_plays(_events(spark, folder), secret or secrets.token_bytes(32))


def catalogue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Song records lost, added or changed between the raw catalogue files and the parsed catalogue."""
    parsed = _stored_song_files(spark, catalogue_files_path(folder))
    delivered = raw_json.read_parsed(spark, parsed, PATH_KEY_SCHEMA, SONG_RECORD_SCHEMA).drop("path")
    return quality.record_differences(delivered, _records(spark, folder))


# --- reports over stored tables --------------------------------------------------------


def _star_schema(spark, folder):
    root = fresh_location(spark, "star")
    etl.etl_star_schema(spark, song_records_path(folder), event_log_path(folder), root)
    return root


def _stored_tables(spark, root):
    schemas = {etl.SONGS: SONGS_SCHEMA, etl.ARTISTS: ARTISTS_SCHEMA, etl.USERS: USERS_SCHEMA, etl.TIME: TIME_SCHEMA, etl.SONGPLAYS: etl.SONGPLAYS_SCHEMA}
    return {name: read_live(spark, root, name, schema, etl.SONGS_PARTITIONS if name == etl.SONGS else None) for name, schema in schemas.items()}


def stored_schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema, then audit it: row counts and broken references."""
    return stored_schema.audit(_stored_tables(spark, _star_schema(spark, folder)))


def profile_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema, then describe every column of its tables.

    The folders of songs cannot hold an empty artist_id, so it counts as missing in songplays, too.
    """
    tables = _stored_tables(spark, _star_schema(spark, folder))
    tables[etl.SONGPLAYS] = tables[etl.SONGPLAYS].withColumn("artist_id", F.nullif("artist_id", F.lit("")))
    return stored_schema.profile(tables)


def songplays_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every song play with the columns of its time, user, song and artist."""
    plays, records = _plays(spark, folder), _records(spark, folder)
    songs = dims.songs_dimension(records)
    return stored_schema.songplays_wide({
        "songs": songs, "artists": dims.artists_dimension(records), "users": dims.users_dimension(plays),
        "time": dims.time_dimension(plays), "songplays": facts.resolved_plays(plays, songs),
    })


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most songs playing at the same moment and when that was."""
    return concurrency.peak_concurrent_plays(_events(spark, folder), _log_partitions(spark, folder))


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who play songs in several sessions at the same moment, and for how long."""
    return concurrency.shared_accounts(_events(spark, folder), _log_partitions(spark, folder))


# --- streaming ----------------------------------------------------------------------


def _stream_root(spark):
    root = fresh_location(spark, "stream")
    return root, root + "/_checkpoints"


def stream_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into the songplays table and return the stored rows."""
    from encore.streaming import jobs as streams

    root, checkpoints = _stream_root(spark)
    out = table_path(root, etl.SONGPLAYS)
    streams.stream_songplays(
        streams.event_stream(spark, event_log_path(folder)), _songs(spark, folder), out, checkpoints + "/songplays"
    )
    return read_table(spark, out, etl.SONGPLAYS_SCHEMA)


def stream_plays_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into per-minute play counts and return the stored windows."""
    from encore.streaming import jobs as streams
    from encore.streaming import sinks

    root, checkpoints = _stream_root(spark)
    out = table_path(root, "plays_per_minute")
    streams.stream_plays_per_minute(streams.event_stream(spark, event_log_path(folder)), out, checkpoints + "/minutes")
    return sinks.read_keyed(spark, out, streams.latest_minutes)


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log through deduplication and return the distinct events passed on."""
    from encore.streaming import jobs as streams

    root, checkpoints = _stream_root(spark)
    out = table_path(root, "events")
    streams.stream_dedup_events(streams.event_stream(spark, event_log_path(folder)), out, checkpoints + "/dedup")
    return spark.read.schema(EVENT_SCHEMA).parquet(out)


def stream_user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into the stored level history of all users and return it."""
    from encore.plans import history
    from encore.streaming import jobs as streams

    root, checkpoints = _stream_root(spark)
    streams.stream_user_level_history(streams.event_stream(spark, event_log_path(folder)), root, checkpoints + "/history")
    return history.read_history(spark, root)


def stream_user_level_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into the stored table of current user levels and return it."""
    from encore.streaming import jobs as streams
    from encore.streaming import sinks

    root, checkpoints = _stream_root(spark)
    out = table_path(root, "user_levels")
    streams.stream_user_level_upsert(streams.event_stream(spark, event_log_path(folder)), out, checkpoints + "/levels")
    return streams.user_levels(sinks.read_keyed(spark, out, streams.latest_event))


def stream_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into per-session summaries and return the stored rows."""
    from encore.streaming import jobs as streams
    from encore.streaming import sinks

    root, checkpoints = _stream_root(spark)
    out = table_path(root, "sessions")
    streams.stream_session_summary(streams.event_stream(spark, event_log_path(folder)), out, checkpoints + "/sessions")
    return streams.session_rows(sinks.read_keyed(spark, out, streams.latest_sessions))


def stream_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into daily plays and distinct users and return the stored days."""
    from encore.streaming import jobs as streams
    from encore.streaming import sinks

    root, checkpoints = _stream_root(spark)
    out = table_path(root, "daily_users")
    streams.stream_daily_active_users(streams.event_stream(spark, event_log_path(folder)), out, checkpoints + "/daily")
    return sinks.read_keyed(spark, out, streams.latest_days).select("day", "plays", "active_users", "paid_users")


def stream_log_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw log lines into the events and quarantine partitions and return the landed events."""
    from encore.streaming import jobs as streams

    root, checkpoints = _stream_root(spark)
    out = table_path(root, "parsed_lines")
    streams.stream_log_lines_ingest(streams.line_stream(spark, log_lines_path(folder)), out, checkpoints + "/lines")
    return raw_json.read_parsed(spark, out, LINE_KEY_SCHEMA, EVENT_SCHEMA)


# --- ordered sequences ----------------------------------------------------------------


def _log_partitions(spark, folder):
    from encore.operators.sequences import partitions_for

    return partitions_for(spark, [event_log_path(folder)])


def sessionize_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions per user rebuilt from event times with a 30-minute idle gap."""
    return sessions.sessionize_by_gap(_events(spark, folder), partitions=_log_partitions(spark, folder))


def song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of which song follows which within a session."""
    return sessions.song_transitions(_events(spark, folder), _log_partitions(spark, folder))


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log into a stored slowly changing level history and return the stored table."""
    from encore.plans import history

    root = fresh_location(spark, "history")
    history.merge_into_history(spark, _events(spark, folder), root, _log_partitions(spark, folder))
    return history.read_history(spark, root)


# --- graphs ---------------------------------------------------------------------------


def artist_coplay_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Artist pairs played in at least two common sessions."""
    return graph.artist_coplay_pairs(_fact(spark, folder), 2)


def artist_coplay_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of artists connected through shared sessions."""
    return graph.artist_components(_fact(spark, folder))


def song_transition_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of songs over the song-to-next-song graph."""
    return graph.song_pagerank(sessions.song_transitions(_events(spark, folder), _log_partitions(spark, folder)))


# --- models ---------------------------------------------------------------------------


def song_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten song recommendations per user from implicit play feedback."""
    return models.song_recommendations(_fact(spark, folder), 10)


def song_recommendations_unplayed(spark: SparkSession, folder: str) -> DataFrame:
    """Ten songs per user that they have not played, learnt from plays before 2027 and from all; hit rates are stored."""
    from encore.plans import recommend

    listens = spark.read.parquet(table_path(folder, "listens.parquet"))
    return recommend.recommend_unplayed(spark, listens, JANUARY_2027_MS, fresh_location(spark, "unplayed"))


def song_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """The kind of every song, learnt from plays before 2027 and from all; how well kinds fit later plays is stored."""
    from encore.plans import recommend

    listens = spark.read.parquet(table_path(folder, "listens.parquet"))
    return recommend.group_songs(spark, listens, JANUARY_2027_MS, fresh_location(spark, "kinds"))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's risk of cancelling in the next 30 days, and earlier risks with what came of them."""
    return models.churn_prediction(_events(spark, folder))


# --- building blocks --------------------------------------------------------------------


def scan_parquet_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store the time table partitioned by year and month, then read it back with its declared schema."""
    path = table_path(fresh_location(spark, "time"), etl.TIME)
    etl.store_time(dims.time_dimension(_plays(spark, folder)), path)
    return read_table(spark, path, TIME_SCHEMA)


def sink_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the artists table twice at one path; the second write replaces the first."""
    path = table_path(fresh_location(spark, "artists"), etl.ARTISTS)
    artists = dims.artists_dimension(_records(spark, folder))
    write_table(artists, path)
    write_table(artists, path)
    return read_table(spark, path, dims_schema("artists"))


def sink_parquet_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store the plays partitioned by year and month twice at one path; read back the replaced table."""
    plays = _plays(spark, folder).withColumns(
        {"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")}
    )
    path = table_path(fresh_location(spark, "plays"), "plays")
    write_table(plays, path, ["year", "month"])
    write_table(plays, path, ["year", "month"])
    return read_table(spark, path, plays.schema)


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the log as a named view and select its song plays with SQL."""
    _events(spark, folder).createOrReplaceTempView("staging_events")
    return spark.sql("SELECT * FROM staging_events WHERE page = 'NextSong'")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The five song columns of the catalogue, in order."""
    return basics.project_columns(_records(spark, folder), ["song_id", "title", "artist_id", "year", "duration"])


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's artist fields under the artists table's names."""
    return basics.project_rename(
        _records(spark, folder),
        {
            "artist_id": "artist_id",
            "artist_name": "name",
            "artist_location": "location",
            "artist_latitude": "latitude",
            "artist_longitude": "longitude",
        },
    )


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Plays joined to songs by title, with the play's year and month replacing the song's year."""
    joined = basics.join_left_title(_plays(spark, folder), _songs(spark, folder))
    derived = basics.derive_columns(
        joined, {"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")}
    )
    return derived.select(
        "start_time", "year", "month", F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )


def filter_song_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose page is exactly 'NextSong'."""
    return basics.filter_song_plays(_events(spark, folder))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with a song_id."""
    return basics.filter_not_null(_records(spark, folder), "song_id")


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with both song_id and artist_id."""
    return basics.drop_null_keys(_records(spark, folder), ["song_id", "artist_id"])


def join_left_title(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with the ids of each song of the same title (NULL ids when none)."""
    return basics.join_left_title(_plays(spark, folder), _songs(spark, folder))


def join_inner_title_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Plays matching a raw catalogue record on both title and artist name."""
    return basics.join_inner_title_artist(_plays(spark, folder), _records(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue without repeated rows."""
    return basics.distinct_rows(_records(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five star-schema tables, read back from storage."""
    return basics.row_counts(_stored_tables(spark, _star_schema(spark, folder)))


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension in ascending start_time order."""
    return basics.sort_by(dims.time_dimension(_plays(spark, folder)), "start_time")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of the time dimension by start_time."""
    return basics.preview_rows(dims.time_dimension(_plays(spark, folder)), 5, ["start_time"])


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time with its whole-second UTC timestamp."""
    return (
        _events(spark, folder)
        .select("ts")
        .where(F.col("ts").isNotNull())
        .distinct()
        .select("ts", calendar.epoch_ms_to_timestamp("ts").alias("start_time"))
    )


def _play_seconds(spark, folder):
    return _plays(spark, folder).select("start_time").where(F.col("start_time").isNotNull()).distinct()


def _date_field(spark, folder, field):
    return _play_seconds(spark, folder).select("start_time", calendar.calendar_fields("start_time")[field].alias(field))


def date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day (0-23) of each play second."""
    return _date_field(spark, folder, "hour")


def date_day(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month of each play second."""
    return _date_field(spark, folder, "day")


def date_week(spark: SparkSession, folder: str) -> DataFrame:
    """ISO-8601 week of each play second."""
    return _date_field(spark, folder, "week")


def date_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month of each play second."""
    return _date_field(spark, folder, "month")


def date_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of each play second."""
    return _date_field(spark, folder, "year")


def date_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday of each play second, 1 = Sunday to 7 = Saturday."""
    return _date_field(spark, folder, "weekday")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness report of the songplay_id given to every fact row."""
    keyed = facts.songplays_fact(_plays(spark, folder), _songs(spark, folder))
    return basics.surrogate_key_report(keyed, "songplay_id")


def extract_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of each play second spelled with SQL EXTRACT."""
    return basics.extract_date_parts_sql(_plays(spark, folder))


def scalar_udf_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The epoch-ms conversion as a vectorised Python function, for parity with the native one."""
    convert = calendar.python_udf_epoch_ms_to_timestamp()
    stamps = _events(spark, folder).select("ts").where(F.col("ts").isNotNull()).distinct()
    return stamps.select("ts", convert("ts").alias("start_time"))


def level_changes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades and downgrades between free and paid per month."""
    return sessions.level_changes_by_month(_events(spark, folder), _log_partitions(spark, folder))


def artist_listeners_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners per artist and month."""
    return reports.artist_listeners_by_month(_fact(spark, folder))

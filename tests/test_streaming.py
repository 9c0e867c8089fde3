"""Streaming jobs: final results equal the batch answers, across batching and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from encore.operators import reports
from encore.operators.dimensions import song_plays, songs_dimension
from encore.operators.facts import RESOLVED_PLAYS_DUCKDB_SQL
from encore.operators.sequences import number_rows
from encore.plans import jobs
from encore.schemas import EVENT_SCHEMA, SONGPLAYS_SCHEMA
from encore.sources import raw_json
from encore.sources.tables import fresh_location, read_table
from encore.streaming import jobs as streams
from encore.streaming import sinks
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def landing(spark, odd_folder):
    """The odd event log landed as one file per log_date, split into an early and a late half."""
    root = fresh_location(spark, "landing")
    events = jobs._events(spark, odd_folder)
    days = sorted(r.log_date for r in events.select("log_date").distinct().collect())
    cut = days[len(days) // 2]
    early, late = root + "/early", root + "/late"
    events.where(F.col("log_date") < cut).repartition("log_date").write.parquet(early)
    events.where(F.col("log_date") >= cut).repartition("log_date").write.parquet(late)
    return {"root": root, "early": early, "late": late, "folder": odd_folder}


def _run_in_two_parts(spark, landing, start, files=3):
    """Stream the early files, restart, then stream early and late files with the same checkpoint."""
    root = fresh_location(spark, "run")
    source = root + "/source"
    os.makedirs(source.replace("file:", ""), exist_ok=True)
    out = root + "/out"
    checkpoint = root + "/checkpoint"
    for part in ("early", "late"):
        src = landing[part].replace("file:", "")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(source.replace("file:", ""), f"{part}-{name}"))
        start(streams.event_stream(spark, source, max_files_per_trigger=files), out, checkpoint)
    return out


def test_songplays_stream_equals_batch(spark, landing):
    songs = songs_dimension(jobs._records(spark, landing["folder"]))
    out = _run_in_two_parts(spark, landing, lambda s, o, c: streams.stream_songplays(s, songs, o, c))
    stored = read_table(spark, out, SONGPLAYS_SCHEMA)
    assert_same_rows(stored.drop("songplay_id"), landing["folder"], RESOLVED_PLAYS_DUCKDB_SQL)
    assert stored.select("songplay_id").distinct().count() == stored.count()


def test_plays_per_minute_equals_batch(spark, landing):
    out = _run_in_two_parts(spark, landing, streams.stream_plays_per_minute)
    got = sinks.read_keyed(spark, out, streams.latest_minutes)
    plays = song_plays(jobs._events(spark, landing["folder"])).where("ts IS NOT NULL")
    expected = plays.groupBy(F.date_trunc("minute", "start_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count("*").alias("plays")
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_dedup_stream_equals_batch(spark, landing):
    out = _run_in_two_parts(spark, landing, streams.stream_dedup_events)
    got = spark.read.schema(EVENT_SCHEMA).parquet(out)
    assert_same_rows(got, landing["folder"], f"SELECT * EXCLUDE (log_date, copies) FROM ({reports.EVENT_DEDUP_DUCKDB_SQL})")


def test_user_level_upsert_equals_latest_level(spark, landing):
    out = _run_in_two_parts(spark, landing, streams.stream_user_level_upsert)
    got = streams.user_levels(sinks.read_keyed(spark, out, streams.latest_event))
    sql = f"SELECT user_id, level, last_seen_ts FROM ({reports.USER_LATEST_LEVEL_DUCKDB_SQL})"
    assert_same_rows(got, landing["folder"], sql)


def test_session_summary_equals_batch(spark, landing):
    out = _run_in_two_parts(spark, landing, streams.stream_session_summary)
    assert_same_rows(streams.session_rows(sinks.read_keyed(spark, out, streams.latest_sessions)), landing["folder"], reports.USER_SESSIONS_DUCKDB_SQL)


def test_daily_active_users_equals_batch(spark, landing):
    out = _run_in_two_parts(spark, landing, streams.stream_daily_active_users)
    got = sinks.read_keyed(spark, out, streams.latest_days).select("day", "plays", "active_users", "paid_users")
    assert_same_rows(got, landing["folder"], reports.DAILY_ACTIVE_USERS_DUCKDB_SQL)


def test_log_lines_stream_equals_batch(spark, odd_folder):
    root = fresh_location(spark, "lines")
    lines = spark.read.parquet(jobs.log_lines_path(odd_folder))
    source = root + "/source"
    lines.repartition(6).write.parquet(source)
    out, checkpoint = root + "/parsed", root + "/checkpoint"
    for _ in range(2):
        streams.stream_log_lines_ingest(streams.line_stream(spark, source, 2), out, checkpoint)
    got = raw_json.read_parsed(spark, out, jobs.LINE_KEY_SCHEMA, EVENT_SCHEMA)
    expected = jobs.scan_json_events(spark, odd_folder)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bad = raw_json.read_quarantine(spark, out, jobs.LINE_KEY_SCHEMA, "line")
    expected_bad = jobs.malformed_log_lines(spark, odd_folder)
    assert bad.exceptAll(expected_bad).count() == 0 and expected_bad.exceptAll(bad).count() == 0


def test_registered_stream_jobs_run_on_a_single_file(spark, folder):
    got = jobs.stream_session_summary(spark, folder)
    assert_same_rows(got, folder, reports.USER_SESSIONS_DUCKDB_SQL)


def test_ids_stay_unique_over_any_number_of_partitions(spark):
    # Two invented batches in more partitions than a fixed part of the id could tell apart.
    ids = [number_rows(spark.range(600).repartition(300), "songplay_id", batch << 40) for batch in (0, 1)]
    assert sorted(r.songplay_id for r in ids[0].unionByName(ids[1]).collect()) == [*range(600), *range(1 << 40, (1 << 40) + 600)]
    assert number_rows(spark.range(0), "songplay_id").count() == 0


def test_keyed_table_survives_stops_and_repeats(spark, monkeypatch):
    combine = sinks.replace_by_key(["key"], "version")
    path, expected = fresh_location(spark, "keyed"), {}
    table = sinks.KeyedTable(path, combine, fold_after=3)
    stored = lambda: {r.key: r.version for r in sinks.read_keyed(spark, path, combine).collect()}
    with pytest.raises(FileNotFoundError):
        stored()
    for turn in range(11):
        rows = [(key, (turn * 7 + key * 5) % 13) for key in range(turn, turn + 4)]  # some are older than what is stored
        updates = spark.createDataFrame(rows, "key int, version int")
        if turn:
            with monkeypatch.context() as patch:  # stopped when the rows are written, before they count
                patch.setattr(sinks, "file_system", stop_at_mark(sinks.file_system))
                with pytest.raises(KeyboardInterrupt):
                    table.merge(updates)
            assert stored() == expected
        if turn == 6:
            table = sinks.KeyedTable(path, combine, fold_after=3)  # another run goes on
        for _ in range(1 + turn % 2):
            table.merge(updates)
        expected = {key: max(version, expected.get(key, -1)) for key, version in {**expected, **dict(rows)}.items()}
        assert stored() == expected
    assert len(sinks._parts(spark, path)) <= 3


def stop_at_mark(file_system):
    def opened(spark, path):
        if "/marks/" in path:
            raise KeyboardInterrupt
        return file_system(spark, path)

    return opened


def test_a_long_running_query_on_a_timer_reaches_the_batch_answer(spark, landing):
    root = fresh_location(spark, "timer")
    query = streams.stream_session_summary(
        streams.event_stream(spark, landing["early"], max_files_per_trigger=5),
        root + "/out",
        root + "/checkpoint",
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.session_rows(sinks.read_keyed(spark, root + "/out", streams.latest_sessions))
    early = spark.read.parquet(landing["early"])
    from encore.operators.reports import user_sessions

    expected = user_sessions(early)
    assert got.exceptAll(expected.select(got.columns)).count() == 0
    assert expected.select(got.columns).exceptAll(got).count() == 0

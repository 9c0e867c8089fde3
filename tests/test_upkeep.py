"""Raw loads, and changes and reports over stored star-schema tables, also after a stop."""

import datetime

import pytest
from pyspark.sql import functions as F

from encore.operators import concurrency, dimensions, facts
from encore.plans import etl, jobs, raw_load
from encore.schemas import EVENT_LOG_SCHEMA, EVENT_SCHEMA, SONG_RECORD_SCHEMA
from encore.sources import raw_json
from encore.sources.tables import fresh_location, table_path
from tests.compare import assert_same_rows


def same(one, two):
    return one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_every_raw_record_is_loaded_or_rejected_once(spark, odd_folder):
    root = fresh_location(spark, "raw")
    files = spark.read.parquet(jobs.catalogue_files_path(odd_folder))
    lines = spark.read.parquet(jobs.log_lines_path(odd_folder))
    for _ in range(2):  # a rerun replaces all tables
        counts = {r.table_name: r.row_count for r in raw_load.load_raw(spark, files, lines, root).collect()}
    records = raw_json.parsed_rows(raw_json.parse_strict(files, "body", SONG_RECORD_SCHEMA, []), [], SONG_RECORD_SCHEMA).cache()
    events = raw_json.parsed_rows(raw_json.parse_strict(lines, "line", EVENT_SCHEMA, []), [], EVENT_SCHEMA).cache()
    assert records.count() + counts["rejected_songs"] == files.where("body rlike '\\\\S'").count()
    assert events.count() + counts["rejected_events"] == lines.where("line rlike '\\\\S'").count()
    stored = jobs._stored_tables(spark, root)
    plays, songs = dimensions.song_plays(events), dimensions.songs_dimension(records)
    expected = {
        "songs": songs, "artists": dimensions.artists_dimension(records), "users": dimensions.users_dimension(plays),
        "time": dimensions.time_dimension(plays), "songplays": facts.resolved_plays(plays, songs),
    }
    for name, rows in expected.items():
        assert same(stored[name].drop("songplay_id"), rows) and counts[name] == rows.count() > 0
    rejected = spark.read.parquet(table_path(root, "rejected_events"))
    assert rejected.join(lines, ["file_name", "line_no", "line"], "left_semi").count() == rejected.count()


@pytest.fixture
def star(spark, odd_folder):
    root = fresh_location(spark, "star")
    etl.etl_star_schema(spark, jobs.song_records_path(odd_folder), jobs.event_log_path(odd_folder), root)
    return root


def test_peak_plays_equal_brute_force(spark, odd_folder):
    assert_same_rows(jobs.peak_concurrent_plays(spark, odd_folder), odd_folder, concurrency.PEAK_CONCURRENT_PLAYS_DUCKDB_SQL)
    day = 86_400_000  # invented plays: across midnights, touching ends, copies, lengths out of range
    plays = [(day - 5000, 10.0), (day - 5000, 10.0), (day + 5000, 1.0), (day + 6000, 1.5), (day + 6200, 0.001), (3 * day, 0.0), (3 * day + 7, 90_000.0), (5 * day, 86_400.0), (6 * day + 1, 1.0), (None, 1.0)]
    names = EVENT_LOG_SCHEMA.fieldNames()
    rows = [tuple({"page": "NextSong", "ts": ts, "length": length}.get(n) for n in names) for ts, length in plays]
    expected = {}
    distinct = {(ts, ts + int(length * 1000)) for ts, length in plays if ts is not None and 0.001 <= length <= 86_400}
    for d in {ts // day for ts, _ in distinct}:
        moments = sorted({d * day, *(ts for ts, _ in distinct if ts // day == d)})
        high = max(moments, key=lambda m: (sum(a <= m < b for a, b in distinct), -m))
        expected[datetime.date(1970, 1, 1) + datetime.timedelta(d)] = (sum(ts // day == d for ts, _ in distinct), sum(a <= high < b for a, b in distinct), high)
    found = concurrency.peak_concurrent_plays(spark.createDataFrame(rows, EVENT_LOG_SCHEMA), 5)
    assert {r.day: r[1:] for r in found.collect()} == expected


def test_daily_files_equal_the_full_load_also_after_stops(spark, odd_folder, monkeypatch):
    files = spark.read.parquet(jobs.catalogue_files_path(odd_folder))
    lines = spark.read.parquet(jobs.log_lines_path(odd_folder))
    names = [r.file_name for r in lines.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").limit(4).collect()]
    lines = lines.where(F.col("file_name").isin(names)).cache()
    root, whole = fresh_location(spark, "files"), fresh_location(spark, "whole")
    raw_load.load_catalogue(spark, files, root)
    raw_load.load_raw(spark, files, lines, whole)
    raw_load.load_daily_files(spark, lines.where(F.col("file_name") == min(names)), root)
    calls = []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return record(*args)

    record = raw_load.mark_finished
    monkeypatch.setattr(raw_load, "mark_finished", stop)  # a file is stored but not recorded
    with pytest.raises(KeyboardInterrupt):
        raw_load.load_daily_files(spark, lines, root)
    plays = raw_load.load_daily_files(spark, lines, root)
    assert len(calls) == 4
    assert plays.select("songplay_id").distinct().count() == plays.count() > 0
    for name, rows in jobs._stored_tables(spark, whole).items():
        stored = plays if name == "songplays" else jobs._stored_tables(spark, root)[name]
        assert same(stored.drop("songplay_id"), rows.drop("songplay_id")), name
    rejected = [spark.read.parquet(table_path(r, "rejected_events")).select("file_name", "line_no", "line") for r in (root, whole)]
    assert same(*rejected)

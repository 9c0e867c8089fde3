"""Stored-table jobs: pipelines, read-back, appends, month rebuilds, compaction and daily loads."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import dimensions, facts
from encore.plans import etl, incremental, jobs, maintenance
from encore.schemas import SONG_RECORD_SCHEMA, SONGPLAYS_SCHEMA, SONGS_PARTITIONS, SONGS_SCHEMA
from encore.sources.folders import local_folder, measure_folders
from encore.sources.tables import fresh_location, read_table, table_path
from encore.sources.versions import read_live
from tests.compare import assert_same_rows, duckdb_result


def _count(folder, sql):
    return duckdb_result(folder, f"SELECT count(*) AS n FROM ({sql})").n[0]


def test_star_schema_counts(spark, folder):
    got = {r.table_name: r.row_count for r in jobs.etl_star_schema(spark, folder).collect()}
    assert got == {
        "songs": _count(folder, dimensions.SONGS_DIMENSION_DUCKDB_SQL),
        "artists": _count(folder, dimensions.ARTISTS_DIMENSION_DUCKDB_SQL),
        "users": _count(folder, dimensions.USERS_DIMENSION_DUCKDB_SQL),
        "time": _count(folder, dimensions.TIME_DIMENSION_DUCKDB_SQL),
        "songplays": _count(folder, facts.RESOLVED_PLAYS_DUCKDB_SQL),
    }


def test_rerun_replaces_whole_tables(spark, odd_folder):
    root = fresh_location(spark, "rerun")
    records = jobs.song_records_path(odd_folder)
    first = {r.table_name: r.row_count for r in etl.etl_song_data(spark, records, root).collect()}
    second = {r.table_name: r.row_count for r in etl.etl_song_data(spark, records, root).collect()}
    assert first == second


def test_time_sorted_within_stored_partitions(spark, folder):
    root = fresh_location(spark, "time")
    path = table_path(root, "time")
    etl.store_time(dimensions.time_dimension(jobs.song_plays(spark, folder)), path)
    for dirpath, _, files in os.walk(path.replace("file:", "")):
        data = sorted(f for f in files if f.endswith(".parquet"))
        if not data:
            continue
        import pyarrow.parquet as pq

        values = []
        for f in data:
            values += pq.read_table(os.path.join(dirpath, f)).column("start_time").to_pylist()
        assert values == sorted(values), dirpath


def test_read_stored_songs_keeps_types_and_order(spark, tmp_path):
    # Invented songs: an id that looks like a number and an empty artist id.
    rows = [("SO1", "A", "007", 2001, 1.0), ("SO2", "B", "", 0, 2.0), ("SO3", "C", "AR3", None, None)]
    songs = spark.createDataFrame(rows, SONGS_SCHEMA)
    path = str(tmp_path / "songs")
    etl.store_songs(songs, path)
    back = read_table(spark, path, SONGS_SCHEMA)
    assert back.columns == ["song_id", "title", "artist_id", "year", "duration"]
    assert sorted(back.collect()) == sorted([("SO1", "A", "007", 2001, 1.0), ("SO2", "B", None, 0, 2.0), ("SO3", "C", "AR3", None, None)])
    empty = str(tmp_path / "empty")
    etl.store_songs(songs.limit(0), empty)
    assert read_table(spark, empty, SONGS_SCHEMA).count() == 0


def test_insert_select_appends_with_nulls(spark, folder):
    table = jobs.insert_select_songplays(spark, folder)
    strict = facts.STRICT_SONGPLAYS_DUCKDB_SQL
    assert table.columns == SONGPLAYS_SCHEMA.fieldNames()
    assert table.where("songplay_id IS NOT NULL OR year IS NOT NULL OR month IS NOT NULL").count() == 0
    assert_same_rows(table.drop("songplay_id", "year", "month"), folder, strict)


def test_month_rebuild(spark, folder):
    rebuilt = jobs.songplays_month_rebuild(spark, folder)
    expected = f"SELECT * FROM ({facts.RESOLVED_PLAYS_DUCKDB_SQL}) WHERE year = 2026 AND month = 12"
    assert_same_rows(rebuilt, folder, expected)


def test_month_rebuild_leaves_other_months(spark, odd_folder):
    root = fresh_location(spark, "rebuild")
    etl.etl_star_schema(spark, jobs.song_records_path(odd_folder), jobs.event_log_path(odd_folder), root)
    path = table_path(root, "songplays")
    before = read_table(spark, path, SONGPLAYS_SCHEMA).where("NOT (year = 2026 AND month = 12)").collect()
    songs = etl.read_songs_table(spark, table_path(root, "songs"))
    events = jobs._events(spark, odd_folder)
    for _ in range(2):
        maintenance.rebuild_songplays_month(spark, events, songs, path, 2026, 12)
    after = read_table(spark, path, SONGPLAYS_SCHEMA)
    assert sorted(after.where("NOT (year = 2026 AND month = 12)").collect()) == sorted(before)
    ids = after.agg(F.count("*").alias("n"), F.count_distinct("songplay_id").alias("d")).first()
    assert ids.n == ids.d
    maintenance.rebuild_songplays_month(spark, events.where("ts < 0"), songs, path, 2026, 12)
    emptied = read_table(spark, path, SONGPLAYS_SCHEMA)
    assert emptied.where("year = 2026 AND month = 12").count() == 0
    assert sorted(emptied.where("NOT (year = 2026 AND month = 12)").collect()) == sorted(before)


def test_compaction_one_file_per_directory(spark, folder):
    compacted = jobs.compact_songs_table(spark, folder)
    assert_same_rows(compacted, folder, dimensions.SONGS_DIMENSION_DUCKDB_SQL)
    path = compacted.inputFiles()[0]
    root = path.split("/year=")[0].replace("file:", "")
    for dirpath, _, files in os.walk(root):
        data = [f for f in files if f.endswith(".parquet")]
        assert len(data) <= 1, dirpath


def test_compacted_songs_in_many_folders_are_listed_by_tasks(spark, odd_folder):
    root = fresh_location(spark, "star")
    etl.etl_song_data(spark, jobs.song_records_path(odd_folder), root)
    by_spark = maintenance.read_compacted_songs(spark, root)
    by_tasks = maintenance.read_compacted_songs(spark, root, most_folders=1)
    assert by_spark.inputFiles() and by_tasks.inputFiles() == []
    assert sorted(map(str, by_tasks.collect())) == sorted(map(str, by_spark.collect())) != []
    folder = local_folder(spark, root + "/songs")
    size, rows = measure_folders(spark, folder, SONGS_PARTITIONS)
    files = [os.path.join(place, f) for place, _, names in os.walk(folder) for f in names if f.endswith(".parquet") and f[0] not in "_."]
    assert (size, rows) == (sum(map(os.path.getsize, files)), by_spark.count())


def test_pipeline_reads_raw_json_from_nested_folders(spark, odd_folder, tmp_path):
    """The song load reads one-object-per-file JSON from nested folders, as delivered."""
    import pandas as pd

    files = pd.read_parquet(os.path.join(odd_folder, "song_files.parquet"))
    root = tmp_path / "song_data"
    for r in files.itertuples():
        target = root / r.path.split("song_data/", 1)[1]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(r.body)
    out = fresh_location(spark, "json")
    counts = {row.table_name: row.row_count for row in etl.etl_song_data(spark, str(root / "*" / "*" / "*" / "*.json"), out, "json").collect()}
    # The JSON reader is permissive (a mistyped field becomes NULL instead of rejecting the
    # file), so every song the strict parser accepts must be among the stored songs.
    strict = dimensions.songs_dimension(jobs.scan_json_songs(spark, odd_folder))
    stored = etl.read_songs_table(spark, table_path(out, "songs"))
    assert counts["songs"] == stored.count() > 0
    assert strict.exceptAll(stored).count() == 0


def test_fact_is_the_same_with_or_without_a_broadcast_catalogue(spark, odd_folder):
    counts, usual = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in ("-1", "1g"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        root = fresh_location(spark, "limit")
        etl.etl_song_data(spark, jobs.song_records_path(odd_folder), root)
        etl.etl_log_data(spark, jobs.event_log_path(odd_folder), root)
        counts.append(read_table(spark, table_path(root, "songplays"), SONGPLAYS_SCHEMA).drop("songplay_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert counts[0].exceptAll(counts[1]).count() == 0 and counts[1].exceptAll(counts[0]).count() == 0


def test_compaction_splits_only_past_the_target_size(spark, folder):
    root = fresh_location(spark, "compact")
    etl.etl_song_data(spark, jobs.song_records_path(folder), root)
    path = table_path(root, "songs")
    before = read_table(spark, path, SONGS_SCHEMA)
    expected = before.collect()
    maintenance.compact_table(spark, root, "songs", SONGS_SCHEMA, ["year", "artist_id"], target_file_bytes=1)
    assert read_table(spark, path, SONGS_SCHEMA).count() == 0
    after = read_live(spark, root, "songs", SONGS_SCHEMA)
    assert sorted(after.collect(), key=repr) == sorted(expected, key=repr)
    per_dir = {}
    for f in after.inputFiles():
        per_dir.setdefault(f.rsplit("/", 1)[0], 0)
        per_dir[f.rsplit("/", 1)[0]] += 1
    rows_per_dir = after.groupBy("year", "artist_id").count().agg(F.max("count")).first()[0]
    assert max(per_dir.values()) == rows_per_dir


def test_a_small_folder_is_a_single_file_with_its_values_restored(spark, tmp_path):
    # Invented songs, with artist ids that a folder's name cannot hold as they are.
    ids = ["007", "", "a=b/c%41", "Björk: {x}[y]", "dots..", "plain"]
    rows = [(f"S{i}", None if i % 5 == 0 else f"title {i}", ids[i % 6], None if i % 7 == 0 else i % 3, None if i % 4 == 0 else i / 4) for i in range(60)]
    songs = spark.createDataFrame(rows, SONGS_SCHEMA)
    path = str(tmp_path / "many songs")
    for _ in range(2):
        etl.store_songs(songs, path)
    assert sorted(map(str, etl.read_songs_table(spark, path).collect())) == sorted(map(str, songs.collect()))
    folders = [files for _, folders, files in os.walk(path) if not folders]
    assert len(folders) == songs.select("year", "artist_id").distinct().count()
    assert all(len(files) == 1 for files in folders)


def test_the_driver_holds_no_file_of_the_songs_table(spark, odd_folder):
    assert jobs.dim_songs(spark, odd_folder).inputFiles() == []


def test_daily_load_needs_few_jobs_for_each_day(spark):
    root, jobs_run = fresh_location(spark, "days"), []
    songs = spark.createDataFrame([("A song", "s", "a")], "title string, song_id string, artist_id string")
    etl.store_song_tables(spark, songs.selectExpr(*(f.name if f.name in songs.columns else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in SONG_RECORD_SCHEMA)), root)
    for first, last in ((1, 2), (3, 12)):
        plays = [(datetime.date(2026, 11, day), "A song", "NextSong", 1_793_500_000_000 + day * 86_400_000, str(day)) for day in range(first, last + 1)]
        rows = spark.createDataFrame(plays, "log_date date, song string, page string, ts bigint, userId string")
        path = table_path(fresh_location(spark, "log"), "event_log")
        rows.write.parquet(path)
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
        counts = incremental.load_daily(spark, path, root)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before)
        assert {r.row_count for r in counts.collect()} == {last}
    assert jobs_run[1] - jobs_run[0] <= 8 * 4

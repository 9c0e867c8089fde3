"""Loads of the star schema from raw JSON, with every rejected text kept in quarantine.

:func:`load_raw` replaces all tables at once. :func:`load_daily_files` adds the daily log
files one by one. A finished file is recorded, and all that a file has brought lies in
partitions of its own, so a file that was stopped half-way is replaced when it is loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.dimensions import song_plays
from encore.plans import etl
from encore.plans.incremental import finished_names, mark_finished
from encore.plans.portions import keep_apart, prepare_portions, store_portion
from encore.schemas import EVENT_SCHEMA, SONG_RECORD_SCHEMA, SONGPLAYS_SCHEMA, TIME_PARTITIONS, TIME_SCHEMA, USERS_SCHEMA, struct_of
from encore.sources import raw_json
from encore.sources.tables import count_rows, fresh_location, path_exists, read_table, write_table
from encore.sources.versions import live_path

REJECTED_SONGS = "rejected_songs"
REJECTED_EVENTS = "rejected_events"
FILE_SCHEMA = struct_of([("path", T.StringType())])
LINE_SCHEMA = struct_of([("file_name", T.StringType()), ("line_no", T.LongType())])


def _parsed(spark: SparkSession, raw: DataFrame, text: str, schema: T.StructType, place: T.StructType, quarantine: str) -> DataFrame:
    """The records of all accepted texts; the rejected ones are stored as they are, with their place."""
    path = fresh_location(spark, "parsed")
    raw_json.store_parsed(raw_json.parse_strict(raw, text, schema, place.fieldNames()), path)
    write_table(raw_json.read_quarantine(spark, path, place, text), quarantine)
    return raw_json.read_parsed(spark, path, place, schema).drop(*place.fieldNames())


def load_catalogue(spark: SparkSession, catalogue_files: DataFrame, output_root: str) -> DataFrame:
    """Store songs, artists and rejected files, (path, body) with one JSON object each; their row counts."""
    quarantine = live_path(spark, output_root, REJECTED_SONGS)
    records = _parsed(spark, catalogue_files, "body", SONG_RECORD_SCHEMA, FILE_SCHEMA, quarantine)
    return etl.store_song_tables(spark, records, output_root).unionByName(_rejected(spark, quarantine, REJECTED_SONGS, FILE_SCHEMA, "body"))


def _rejected(spark: SparkSession, path: str, name: str, place: T.StructType, text: str) -> DataFrame:
    return count_rows(read_table(spark, path, T.StructType([*place.fields, T.StructField(text, T.StringType())])), name)


def load_raw(spark: SparkSession, catalogue_files: DataFrame, log_lines: DataFrame, output_root: str) -> DataFrame:
    """Store the five tables and two quarantine tables; (table_name, row_count) of what is stored.

    ``catalogue_files`` has (path, body) with one JSON object per file, ``log_lines`` has
    (file_name, line_no, line). Each text is parsed once, against the declared schemas. A
    text that is not blank is loaded or rejected, never both: repeated lines are loaded as
    often as they occur. All seven tables are replaced whole.
    """
    counts = load_catalogue(spark, catalogue_files, output_root)
    quarantine = live_path(spark, output_root, REJECTED_EVENTS)
    events = _parsed(spark, log_lines, "line", EVENT_SCHEMA, LINE_SCHEMA, quarantine)
    counts = counts.unionByName(etl.store_log_tables(spark, events, output_root))
    return counts.unionByName(_rejected(spark, quarantine, REJECTED_EVENTS, LINE_SCHEMA, "line"))


FILE = "log_file"
#: Bits of a songplay_id below the file's number, which count the rows of a run.
FILE_ID_BITS = 43


def _mark(file_name: str) -> str:
    """The name under which a file is recorded and its rows are kept."""
    return file_name.replace("%", "%25").replace("/", "%2F")


def load_daily_files(spark: SparkSession, log_lines: DataFrame, output_root: str) -> DataFrame:
    """Load every unfinished daily file in the order of the names; all stored songplays.

    The songs table must be stored under ``output_root`` already. Files that arrive later
    are loaded by the next run, and finished ones never again. Users and seconds are stored
    once, whatever number of files they are in; rejected lines are kept with their file.
    """
    for name, schema, partitions in ((etl.USERS, USERS_SCHEMA, None), (etl.TIME, TIME_SCHEMA, TIME_PARTITIONS)):
        if not path_exists(spark, live_path(spark, output_root, name)):
            write_table(spark.createDataFrame([], schema), live_path(spark, output_root, name), partitions)
    done = finished_names(spark, output_root)
    names = sorted(r.file_name for r in log_lines.select("file_name").distinct().collect())
    if waiting := [name for name in names if _mark(name) not in done]:
        arrived = _prepare_files(spark, log_lines.where(F.col("file_name").isin(waiting)), output_root)
        for number, name in enumerate(waiting, len(done)):
            store_portion(spark, arrived, output_root, FILE, _mark(name), number << FILE_ID_BITS)
            mark_finished(spark, output_root, _mark(name))
    return read_table(spark, live_path(spark, output_root, etl.SONGPLAYS), SONGPLAYS_SCHEMA)


def _prepare_files(spark: SparkSession, lines: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """What the lines of all these files add to each table, by file. Each line is parsed once."""
    path = fresh_location(spark, "parsed")
    raw_json.store_parsed(raw_json.parse_strict(lines, "line", EVENT_SCHEMA, LINE_SCHEMA.fieldNames()), path)
    mark = F.replace(F.replace("file_name", F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    events = raw_json.read_parsed(spark, path, LINE_SCHEMA, EVENT_SCHEMA).withColumn(FILE, mark)
    rejected = raw_json.read_quarantine(spark, path, LINE_SCHEMA, "line").withColumn(FILE, mark)
    songs = etl.read_songs_table(spark, live_path(spark, output_root, etl.SONGS))
    return prepare_portions(spark, song_plays(events), songs, output_root, FILE) | {REJECTED_EVENTS: keep_apart(rejected, FILE)}

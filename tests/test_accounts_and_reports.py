"""Shared accounts, reported plays, anonymous plays, unique keys and lost records, against brute force."""

import hashlib
import hmac
import os
from collections import Counter

import pytest

from encore.operators import concurrency, facts, play_reports, privacy, quality
from encore.plans import jobs
from encore.schemas import EVENT_LOG_SCHEMA, SONG_FIELDS, SONG_RECORD_SCHEMA
from tests.compare import assert_same_rows, duckdb_result, normalized_rows, spark_rows
from tests.conftest import data_dir
from tests.json_rules import classify

FOLDERS = ["sf0.01", "odd"]


def log(spark, rows):
    names = EVENT_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({"page": "NextSong", **row}.get(n) for n in names) for row in rows], EVENT_LOG_SCHEMA)


@pytest.mark.parametrize("name", FOLDERS)
def test_jobs_equal_brute_force(spark, name):
    folder = os.path.join(data_dir(), name)
    assert_same_rows(jobs.shared_accounts(spark, folder), folder, concurrency.SHARED_ACCOUNTS_DUCKDB_SQL)
    assert_same_rows(jobs.etl_play_reports(spark, folder), folder, play_reports.REPORTED_PLAYS_FACT_DUCKDB_SQL)
    assert_same_rows(jobs.etl_keyed_star_schema(spark, folder), folder, facts.SINGLE_SONG_PLAYS_DUCKDB_SQL)


@pytest.mark.parametrize("name", FOLDERS)
def test_published_plays_equal_brute_force(spark, name):
    folder, secret = os.path.join(data_dir(), name), b"made up for this test"
    expected = duckdb_result(folder, privacy.ANONYMOUS_PLAYS_DUCKDB_SQL)
    expected["user_id"] = [hmac.new(secret, u.encode(), hashlib.sha256).hexdigest() for u in expected["user_id"]]
    found = spark_rows(jobs.publish_anonymous_plays(spark, folder, secret))[1]
    assert Counter(found) == Counter(normalized_rows(expected.astype(object).where(expected.notna(), None)))


def test_a_secret_is_needed_and_not_printed(spark):
    plays = log(spark, [{"userId": f"u{i}", "ts": 1, "location": "Town, XY", "gender": "F", "song": "s"} for i in range(10)])
    with pytest.raises(ValueError):
        privacy.anonymous_plays(plays, b"")
    found = privacy.anonymous_plays(plays, b"made-up-secret")
    assert {r[1:3] for r in found.collect()} == {("F", "XY")} and found.select("pseudonym").distinct().count() == 10
    plan = found._jdf.queryExecution().toString()
    assert "made-up-secret" not in plan and b"made-up-secret".hex() not in plan.lower()
    assert privacy.anonymous_plays(plays.where("userId <> 'u0'"), b"made-up-secret").count() == 0  # nine users


def test_sessions_that_only_touch_are_not_shared(spark):
    # Invented plays: touching sessions; overlaps within one session; three sessions at once, one of them in two plays.
    rows = [("a", 1, 0, 1.0), ("a", 2, 1000, 1.0), ("b", 1, 0, 2.0), ("b", 1, 1000, 2.0)]
    rows += [("c", 1, 0, 1.0), ("c", 1, 1000, 1.0), ("c", 2, 500, 1.0), ("c", 3, 900, 0.2), ("c", 4, 9000, 1.0), ("", 1, 0, 9.0), ("", 2, 0, 9.0)]
    plays = log(spark, [dict(zip(("userId", "sessionId", "ts", "length"), row)) for row in rows + rows])
    assert [tuple(r) for r in concurrency.shared_accounts(plays, 5).collect()] == [("c", 4, 3, 1000, 3000)]
    assert concurrency.shared_accounts(plays.where("false")).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_find_events_across_tasks(spark, partitions):
    # Invented: one user with many events and reports, a report before all events, users without events.
    events = log(spark, [{"userId": "a", "ts": 10 * i, "itemInSession": i, "level": f"l{i:03}", "page": "Home"} for i in range(1, 200)])
    reports = [(i, "a", None, 10 * i + 5) for i in range(0, 400)] + [(1000, "b", "S", 50), (1001, "", "S", 50), (1002, None, "S", 50), (1003, "a", "S", None)]
    listens = spark.createDataFrame(reports + reports[:9], "event_id long, userId string, song_id string, ts long")
    records = spark.createDataFrame([], SONG_RECORD_SCHEMA)
    found = {r.event_id: r.level for r in play_reports.reported_plays_fact(listens, events, records, partitions).collect()}
    assert found == {i: f"l{min(max(i, 1), 199):03}" for i in range(400)} | dict.fromkeys(range(1000, 1004))


@pytest.mark.parametrize("name", FOLDERS)
def test_lost_and_changed_records_are_listed(spark, name):
    folder = os.path.join(data_dir(), name)
    bodies = [r.body for r in spark.read.parquet(jobs.catalogue_files_path(folder)).collect()]
    fields = [n for n, _ in SONG_FIELDS]
    parsed = [values for status, values in (classify(b, SONG_FIELDS) for b in bodies) if status == "ok"]
    in_files = Counter(tuple(values[n] for n in fields) for values in parsed)
    in_table = Counter(tuple(r) for r in jobs._records(spark, folder).collect())
    expected = {r: (in_files[r], in_table[r]) for r in in_files.keys() | in_table.keys() if in_files[r] != in_table[r]}
    assert {tuple(r)[:-2]: tuple(r)[-2:] for r in jobs.catalogue_reconciliation(spark, folder).collect()} == expected


def test_differences_count_copies(spark):
    rows = lambda values: spark.createDataFrame(values, "title string, duration double")
    files, table = rows([("a", 1.0)] * 3 + [("b", None), ("c", float("nan"))]), rows([("a", 1.0)] * 2 + [("b", 2.0), ("c", float("nan"))])
    found = {(r.title, r.duration): (r.in_files, r.in_table) for r in quality.record_differences(files, table).collect()}
    assert found == {("a", 1.0): (3, 2), ("b", None): (1, 0), ("b", 2.0): (0, 1)}

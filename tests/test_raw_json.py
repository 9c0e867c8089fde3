"""The strict JSON parser against a plain-Python statement of the same rules."""

import os

import pandas as pd
import pytest

from encore.plans import jobs
from encore.schemas import EVENT_FIELDS, EVENT_SCHEMA, SONG_FIELDS, SONG_RECORD_SCHEMA
from encore.sources import raw_json
from tests import json_rules as rules


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return a == b or abs(a - b) <= 1e-12 * max(abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_lines_split_exactly(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines = _table(folder, "log_lines")
    expected_ok, expected_bad = {}, set()
    for r in lines.itertuples():
        status, values = rules.classify(r.line, EVENT_FIELDS)
        if status == "ok":
            expected_ok[(r.file_name, r.line_no)] = values
        elif status == "rejected":
            expected_bad.add((r.file_name, r.line_no))
    got = {(r.file_name, r.line_no): r.asDict() for r in jobs.scan_json_events(spark, folder).collect()}
    bad = {(r.file_name, r.line_no) for r in jobs.malformed_log_lines(spark, folder).collect()}
    assert set(got) == set(expected_ok)
    assert bad == expected_bad
    for key, values in expected_ok.items():
        for name, _ in EVENT_FIELDS:
            assert _same(got[key][name], values[name]), (key, name, got[key][name], values[name])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_song_files_split_exactly(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files = _table(folder, "song_files")
    expected = {}
    for r in files.itertuples():
        status, values = rules.classify(r.body, SONG_FIELDS)
        if status == "ok":
            expected[r.path] = values
    got = {r.path: r.asDict() for r in jobs.scan_json_songs(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        for name, _ in SONG_FIELDS:
            assert _same(got[key][name], values[name]), (key, name)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_inferred_schema(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = rules.infer(_table(folder, "log_lines").line, "log_lines")
    expected.update(rules.infer(_table(folder, "song_files").body, "song_files"))
    got = {(r.source, r.column_name): r.data_type for r in jobs.infer_json_schema(spark, folder).collect()}
    assert got == expected


def test_edge_lines(spark):
    # Invented lines, one per rule of the parser.
    cases = {
        '{"ts": 1, "userId": 7, "song": "A"}': "ok",
        '{"ts": "1"}': "rejected",
        '{"ts": 1.0}': "rejected",
        '{"ts": 1e3}': "rejected",
        '{"length": 3}': "ok",
        '{"length": "NaN"}': "rejected",
        '{"song": true}': "rejected",
        '{"song": "true"}': "ok",
        '{"song": {"a": 1}}': "rejected",
        '{"song": "{not an object}"}': "ok",
        '{"song": "x"}{"song": "x"}': "rejected",
        '{"song": "x"} trailing': "rejected",
        '[{"song": "x"}]': "rejected",
        '"text"': "rejected",
        '{"song": "x"': "rejected",
        "{'song': 'x'}": "rejected",
        '   ': "blank",
        '': "blank",
        '{"Song": "x", "extra": [1, 2]}': "ok",
        '  {"song": "caf\\u00e9 \\/ x"}  ': "ok",
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "line_no long, line string")
    from encore.schemas import EVENT_SCHEMA

    parsed = raw_json.parse_strict(df, "line", EVENT_SCHEMA, ["line_no"]).collect()
    by_no = dict(enumerate(cases))
    got = {by_no[r.line_no]: r.parse_status for r in parsed}
    assert got == {t: s for t, s in cases.items() if s != "blank"}
    for text, status in cases.items():
        assert rules.classify(text, EVENT_FIELDS)[0] == status, text
    song = {by_no[r.line_no]: r.song for r in parsed}
    assert song['  {"song": "caf\\u00e9 \\/ x"}  '] == "café / x"
    assert song['{"Song": "x", "extra": [1, 2]}'] is None


def test_read_nested_files_round_trip(spark, tmp_path):
    # Made-up catalogue files: one valid, one with a year written as a string.
    body = '{"song_id": "SO1", "title": "Alpha", "year": 2001, "duration": 100.5}\n'
    nested = tmp_path / "song_data" / "A" / "B" / "C"
    nested.mkdir(parents=True)
    (nested / "TRA.json").write_text(body)
    (tmp_path / "song_data" / "A" / "TRB.json").write_text('{"song_id": "SO2", "year": "2001"}')
    files = raw_json.read_text_files(spark, str(tmp_path / "song_data"))
    parsed = raw_json.parse_strict(files, "body", SONG_RECORD_SCHEMA, ["path"])
    ok = raw_json.parsed_rows(parsed, ["path"], SONG_RECORD_SCHEMA).collect()
    bad = raw_json.rejected_rows(parsed, ["path"], "body").collect()
    assert [(r.song_id, r.year, r.duration) for r in ok] == [("SO1", 2001, 100.5)]
    assert [r.path.endswith("TRB.json") for r in bad] == [True]


def test_text_after_the_object_is_rejected(spark):
    # Made-up lines: each holds a valid object, and all but the first two something after it.
    lines = ['{"song": "x"}', ' {"song": "]"} ', '{"song": "x"}] junk', '{"song": "x"}]', '{"song": "x"}, 1', '{"song": "x"}{"song": "y"}', '{"song": "x"} junk']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    parsed = raw_json.parse_strict(df, "line", EVENT_SCHEMA, ["line_no"])
    assert {r.line_no for r in parsed.where("parse_status = 'ok'").collect()} == {0, 1}


def test_numbers_in_string_fields_stay_as_written(spark):
    # Made-up lines with numbers where the log declares strings.
    numbers = ["1.50", "1e3", "-0", "0", "12", "1E+400", "0.10"]
    lines = ['{"x": {"song": 7.0}, "artist": "say \\"song\\": 2.50", "song": %s, "level": "1.50"}' % n for n in numbers]
    lines.append('{"artist": "%s", "song": 2.50}' % ("\\n1 " * 50_000))
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows = raw_json.parse_strict(df, "line", EVENT_SCHEMA, ["line_no"]).orderBy("line_no").collect()
    assert [r.song for r in rows] == [*numbers, "2.50"]
    assert rows[0].artist == 'say "song": 2.50' and rows[0].level == "1.50"

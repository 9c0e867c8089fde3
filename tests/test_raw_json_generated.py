"""Generated log lines: the Spark parser and the plain-Python rules classify and type them alike."""

import json
import random

from encore.schemas import EVENT_FIELDS, EVENT_SCHEMA
from encore.sources import raw_json
from tests import json_rules as rules



def _value(rnd: random.Random):
    kind = rnd.choice(["str", "int", "float", "bool", "null", "obj", "arr", "numstr", "nan", "big"])
    return {
        "str": lambda: rnd.choice(["Alpha", "", "true", "{x}", "[y]", "café ☕", "a\\b", "line\nbreak"]),
        "int": lambda: rnd.randint(-10**12, 10**12),
        "float": lambda: rnd.choice([1.5, -0.25, 1e3, 2.0, 123456.789]),
        "bool": lambda: rnd.random() < 0.5,
        "null": lambda: None,
        "obj": lambda: {"k": rnd.randint(0, 9)},
        "arr": lambda: [rnd.randint(0, 9)],
        "numstr": lambda: str(rnd.randint(0, 999)),
        "nan": lambda: "NaN",
        "big": lambda: 10**20,
    }[kind]()


def _line(rnd: random.Random) -> str:
    names = [n for n, _ in EVENT_FIELDS]
    obj = {n: _value(rnd) for n in rnd.sample(names, rnd.randint(0, len(names)))}
    if rnd.random() < 0.2:
        obj["event_id"] = rnd.randint(0, 99)
    text = json.dumps(obj, ensure_ascii=rnd.random() < 0.5)
    damage = rnd.random()
    # Made-up damage of the kinds raw logs carry.
    if damage < 0.05:
        text = text[: rnd.randint(0, max(0, len(text) - 1))]
    elif damage < 0.08:
        text = text + " junk"
    elif damage < 0.11:
        text = text + text
    elif damage < 0.13:
        text = "[" + text + "]"
    elif damage < 0.15:
        text = text.replace('"', "'")
    elif damage < 0.2:
        text = "  " + text + "  "
    return text


def test_generated_lines_agree_with_the_rules(spark):
    rnd = random.Random(11)
    lines = [_line(rnd) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    parsed = {r.line_no: r for r in raw_json.parse_strict(df, "line", EVENT_SCHEMA, ["line_no"]).collect()}
    for i, text in enumerate(lines):
        status, values = rules.classify(text, EVENT_FIELDS)
        if status == "blank":
            assert i not in parsed
            continue
        assert parsed[i].parse_status == status, text
        if status == "ok":
            for name, _ in EVENT_FIELDS:
                got, want = getattr(parsed[i], name), values[name]
                assert got == want, (text, name, got, want)

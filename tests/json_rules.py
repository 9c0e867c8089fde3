"""A plain-Python statement of the strict parsing rules, used to check the Spark parser."""

from __future__ import annotations

import json
import re

from encore.schemas import EVENT_FIELDS, SONG_FIELDS

_BLANK = re.compile(r"^\s*$")
_INT = re.compile(r"^-?(0|[1-9][0-9]*)$")


class _Raw(str):
    """The written text of a JSON number."""


def _reject_constant(name):
    raise ValueError(name)


def _load(text: str):
    return json.loads(text, parse_float=_Raw, parse_int=_Raw, parse_constant=_reject_constant)


def classify(text: str, fields) -> tuple[str, dict | None]:
    """('blank' | 'ok' | 'rejected', typed values)."""
    if _BLANK.match(text):
        return "blank", None
    try:
        obj = _load(text)
    except ValueError:
        return "rejected", None
    if not isinstance(obj, dict):
        return "rejected", None
    out = {}
    for name, dtype in fields:
        v = obj.get(name)
        kind = dtype.typeName()
        if v is None:
            out[name] = None
        elif isinstance(v, bool):
            return "rejected", None
        elif kind == "string":
            if isinstance(v, _Raw) or isinstance(v, str) and not isinstance(v, (dict, list)):
                out[name] = str(v)
            else:
                return "rejected", None
        elif kind == "long":
            if isinstance(v, _Raw) and type(v) is _Raw and _INT.match(v) and -(2**63) <= int(v) < 2**63:
                out[name] = int(v)
            else:
                return "rejected", None
        elif kind == "double":
            if type(v) is _Raw:
                out[name] = float(v)
            else:
                return "rejected", None
    return "ok", out


def kinds_of(text: str):
    """Per present top-level field, the JSON kind of its value, or None when not one object."""
    if _BLANK.match(text):
        return None
    try:
        obj = _load(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    kinds = {}
    for k, v in obj.items():
        if v is None:
            kinds[k] = "null"
        elif isinstance(v, bool):
            kinds[k] = "boolean"
        elif type(v) is _Raw:
            kinds[k] = "integral" if _INT.match(v) else "fractional"
        elif isinstance(v, str):
            kinds[k] = "string"
        else:
            kinds[k] = "other"
    return kinds


def infer(texts, source: str) -> dict:
    seen: dict[str, set] = {}
    for t in texts:
        kinds = kinds_of(t)
        if kinds is None:
            continue
        for k, kind in kinds.items():
            seen.setdefault(k, set()).add(kind)
    out = {}
    for k, kinds in seen.items():
        kinds = kinds - {"null"}
        if kinds and kinds <= {"integral"}:
            t = "bigint"
        elif kinds and kinds <= {"integral", "fractional"}:
            t = "double"
        elif kinds == {"boolean"}:
            t = "boolean"
        else:
            t = "string"
        out[(source, k)] = t
    return out


EVENT_RULES = EVENT_FIELDS
SONG_RULES = SONG_FIELDS

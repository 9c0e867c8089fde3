"""Personal data in texts: addresses and numbers in their usual form, and rewritten ones.

Email and IP addresses, card and phone numbers in plain form are found by fixed patterns, and
always count. People also write ``name (at) mail dot org`` or ``(212) 555-0199``, which no
pattern separates from dates and order numbers. These are found by a semi-Markov conditional
random field. It scores whole candidate spans, by features such as the number of digits, how
they are grouped and marked, a valid check digit and the words before. Dynamic programming
over the candidates, whose length is bounded, then chooses the best set of spans that do not
overlap, with their boundaries and kinds together.

The field is trained on places of the corpus that hold plain personal data: there, made-up
values in many forms are put in its place, and harmless numbers in others.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import bounded_sample

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

TOKENS = 16  # of a candidate span at most
AROUND = 64  # characters on both sides of what may be personal data
_AT = r"\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20at\x20|\x20?@\x20?"
_DOT = r"\x20?[(\[]\x20?(?:dot|\.)\x20?[)\]]\x20?|\x20dot\x20"
_TOKEN = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<number>[0-9]+)|(?P<word>[A-Za-z]+)|(?P<other>.)", re.S | re.I)
#: Where a rewritten address or number may be: numbers between dots, enough digits near each other, or an at sign before a domain.
_PLACE = re.compile(rf"[0-9]{{1,3}}(?:(?:{_DOT})[0-9]{{1,3}}){{3}}|[0-9](?:[\x20().+/-]{{0,3}}[0-9]){{6,}}|(?:{_AT})(?=[A-Za-z0-9-]{{1,40}}(?:{_DOT}|\.[A-Za-z0-9]))", re.I)
#: Words that announce a kind of personal data.
_CUES = {
    "mail": "email", "email": "email", "contact": "email", "ip": "ip", "host": "ip", "server": "ip", "address": "ip", "card": "card", "visa": "card",
    "credit": "card", "phone": "phone", "tel": "phone", "telephone": "phone", "call": "phone", "mobile": "phone", "fax": "phone", "whatsapp": "phone",
}


class Span(NamedTuple):
    """A piece of personal data, from ``start`` to before ``stop`` in characters."""

    kind: str
    start: int
    stop: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    begin = 0
    at = text.find("@")
    while at >= 0:
        name = at - begin - len(text[begin:at].rstrip(_LOCAL))
        domain = name and _DOMAIN.match(text, at + 1)
        if domain:
            yield Span("email", at - name, domain.end())
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)


def plain_spans(text: str) -> list[Span]:
    """Personal data in its usual form, by kind and then by place."""
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            if kind == "ip":
                fits = all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split("."))
            else:
                digits = _NOT_DIGITS.sub("", match[0])
                fits = 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and passes_luhn(digits)
            if fits:
                found.append(Span(kind, *match.span()))
    return found


class Candidate(NamedTuple):
    """A run of tokens that may be personal data of some kinds, and its features."""

    first: int
    last: int
    kinds: tuple[str, ...]
    features: tuple[str, ...]


def _number_features(parts: list[tuple[str, str]], before: str, after: str) -> tuple[str, ...]:
    groups = [value for kind, value in parts if kind == "number"]
    marks = "".join("." if kind == "dot" else value for kind, value in parts if kind != "number")
    digits = "".join(groups)
    plain = all(kind != "dot" for kind, _ in parts)
    octets = len(groups) == 4 and marks == "..." and all(len(g) < 4 and int(g) < 256 for g in groups)
    return (
        f"digits {len(digits)}", "groups " + " ".join(str(len(g)) for g in groups), "marks " + "".join(sorted(set(marks))), f"octets {octets} {plain}",
        f"check digit {passes_luhn(digits)}" if len(digits) > 12 else "short", f"begins {marks[:1] if parts[0][0] != 'number' else groups[0][:2] == '00'}",
        f"before {before}", f"after {after}", f"date {len(groups) > 2 and groups[0][:2] in ('19', '20') and len(groups[0]) == 4 or groups[-1][:2] in ('19', '20') and len(groups[-1]) == 4}",
    )


def _email_features(parts: list[tuple[str, str]], before: str, after: str) -> tuple[str, ...]:
    at = next(i for i, (kind, _) in enumerate(parts) if kind == "at")
    dots = {value.strip().lower() for kind, value in parts[at:] if kind == "dot" or value == "."}
    return (
        "at " + parts[at][1].strip(" ").lower(), "dots " + " ".join(sorted(dots)), f"both {parts[at][1].strip().lower() == 'at'} {'.' in dots}",
        f"end {min(len(parts[-1][1]), 5)} {parts[-1][0]}", f"before {before}", f"after {after}",
    )


def _edge(tokens: list[tuple[str, str]], at: int, step: int) -> str:
    """What touches a candidate: nothing, a letter or digit, a mark with more behind it, or another mark."""
    if not 0 <= at < len(tokens) or tokens[at][1].isspace():
        beyond = at + step
        return "number" if 0 <= beyond < len(tokens) and tokens[beyond][0] == "number" else "free"
    if tokens[at][0] != "other" or tokens[at][1].isalnum() or tokens[at][1] == "_":
        return "joined"
    beyond = at + step
    return "more" if 0 <= beyond < len(tokens) and tokens[beyond][0] in ("number", "word") else "mark"


def candidates(tokens: list[tuple[str, str]]) -> Iterator[Candidate]:
    """All runs of up to ``TOKENS`` tokens that are built like an address or a number."""
    for first, (begins, value) in enumerate(tokens):
        if begins not in ("number", "word") and value not in ("+", "("):
            continue
        cues = [_CUES[word.lower()] for _, word in tokens[max(0, first - 6) : first] if word.lower() in _CUES]
        digits, at, dots = 0, 0, 0
        numeric = begins != "word"
        for last in range(first, min(first + TOKENS, len(tokens))):
            kind, value = tokens[last]
            digits += len(value) * (kind == "number")
            numeric = numeric and (kind in ("number", "dot") or value in " ().+/-" and not (value == "+" and last > first))
            if kind == "at":
                if at or last == first:
                    break
                at = 1
            elif kind == "dot" or value == ".":
                dots += at
            elif not numeric and (kind == "other" and value not in "_%+-" or digits > 19):
                break
            if kind not in ("number", "word"):
                continue
            cue = lambda *kinds: tuple(f"announced {k}" for k in kinds if k in cues)
            edges = _edge(tokens, first - 1, -1), _edge(tokens, last + 1, 1)
            if numeric and 4 <= digits <= 19:
                yield Candidate(first, last + 1, KINDS[1:], _number_features(tokens[first : last + 1], *edges) + cue(*KINDS[1:]))
            elif at and dots and begins != "other":
                yield Candidate(first, last + 1, KINDS[:1], _email_features(tokens[first : last + 1], *edges) + cue("email"))


def _tokens(text: str) -> tuple[list[tuple[str, str]], list[int]]:
    found = [(match.lastgroup, match[0], match.end()) for match in _TOKEN.finditer(text)]
    return [(kind, value) for kind, value, _ in found], [0, *(end for _, _, end in found)]


class PersonalDataModel:
    """Weights of the features for each kind; a span's score is their sum."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def scores(self, found: list[Candidate]) -> list[dict[str, float]]:
        get = self.weights.get
        return [{kind: get((kind, ""), 0.0) + sum(get((kind, f), 0.0) for f in c.features) for kind in c.kinds} for c in found]

    def best(self, text: str) -> list[Span]:
        """The spans without overlap whose scores have the highest sum; all other text scores 0."""
        tokens, places = _tokens(text)
        ending = defaultdict(list)
        found = list(candidates(tokens))
        for candidate, scores in zip(found, self.scores(found)):
            kind = max(scores, key=scores.get)
            if scores[kind] > 0:
                ending[candidate.last].append((candidate.first, scores[kind], kind))
        high, choice = [0.0], [None]
        for last in range(1, len(tokens) + 1):
            options = [(high[first] + score, first, kind) for first, score, kind in ending[last]]
            top = max(options, default=(0.0, 0, ""))
            high.append(max(high[-1], top[0]))
            choice.append(top[1:] if top[0] > high[-2] else None)
        spans, last = [], len(tokens)
        while last:
            if choice[last]:
                first, kind = choice[last]
                spans.append(Span(kind, places[first], places[last]))
                last = first
            else:
                last -= 1
        return spans[::-1]

    def learn(self, examples: list[tuple[str, Span | None]], turns: int = 8, step: float = 0.5, decay: float = 1e-3) -> None:
        """Raise the likelihood of the right spans of each example by gradient steps."""
        prepared = []
        for text, right in examples:
            tokens, places = _tokens(text)
            prepared.append((len(tokens), list(candidates(tokens)), right and (right.kind, right.start, right.stop), places))
        squares: dict[tuple[str, str], float] = defaultdict(lambda: 1e-8)
        for _ in range(turns):
            for size, found, right, places in prepared:
                scores = self.scores(found)
                ending, beginning = defaultdict(list), defaultdict(list)
                for candidate, by_kind in zip(found, scores):
                    total = math.log(sum(map(math.exp, by_kind.values())))
                    ending[candidate.last].append((candidate.first, total))
                    beginning[candidate.first].append((candidate.last, total))
                # Logarithms of the summed weights of all ways to split the text before and after each token.
                ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
                for i in range(1, size + 1):
                    ahead[i] = _log_sum([ahead[i - 1], *(ahead[j] + s for j, s in ending[i])])
                for i in range(size - 1, -1, -1):
                    behind[i] = _log_sum([behind[i + 1], *(behind[j] + s for j, s in beginning[i])])
                for candidate, by_kind in zip(found, scores):
                    outside = ahead[candidate.first] + behind[candidate.last] - ahead[size]
                    for kind, score in by_kind.items():
                        slope = ((kind, places[candidate.first], places[candidate.last]) == right) - math.exp(score + outside)
                        if abs(slope) > 1e-3:
                            for feature in ("", *candidate.features):
                                key = kind, feature
                                change = slope - decay * self.weights[key]
                                squares[key] += change * change
                                self.weights[key] += step * change / math.sqrt(squares[key])


def _log_sum(values: list[float]) -> float:
    high = max(values)
    return high + math.log(sum(math.exp(v - high) for v in values))


def _made_up(chance: random.Random) -> tuple[str, str | None]:
    """A made-up value with its kind, or a harmless number or phrase with None."""
    number = lambda size: "".join(chance.choices("0123456789", k=size))
    word = lambda: "".join(chance.choices("abcdefghijklmnoprstuvw", k=chance.randint(2, 9)))
    kind = chance.choice((*KINDS, None, None, None, None))
    if kind == "email":
        at, dot = chance.choice(((" (at) ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" at ", " dot "), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", "."), ("@", " dot "), ("@", "(dot)"), ("@", "[.]")))
        name = word() + chance.choice(("", "." + word(), "_" + word(), number(2), "-" + word(), dot + word()))
        return name + at + dot.join([word(), *([word()] * chance.randint(0, 1)), chance.choice(("com", "org", "net", "de", "fr", "es", "edu", "io"))]), kind
    if kind == "ip":
        return chance.choice((" dot ", "[.]", "(.)", "[dot]", " [.] ")).join(str(chance.randint(0, chance.choice((9, 99, 255)))) for _ in range(4)), kind
    if kind == "card" or kind is None and chance.random() < 0.25:
        digits = chance.choice("3456") + number(14)
        right = next(d for d in "0123456789" if passes_luhn(digits + d))
        digits += right if kind else str((int(right) + chance.randint(1, 9)) % 10)
        return chance.choice((".", "/", " - ", "  ") if kind else ("", ".", "/", "-", " ", " - ")).join(digits[i : i + 4] for i in range(0, 16, 4)), kind
    a, b, c = str(chance.randint(201, 989)), number(3), number(4)
    if kind == "phone":
        said = chance.choice(("phone ", "tel. ", "call ", "tel: ", "", "", ""))
        return said + chance.choice((f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"0049 {a} {b}{c}", f"001 {a} {b} {c}")), kind
    year, month, day = chance.randint(1900, 2049), f"{chance.randint(1, 12):02}", f"{chance.randint(1, 28):02}"
    return chance.choice((
        f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{year}-{month}-{day} {number(2)}:{number(2)}", f"{month}/{day}/{year}", f"{year}-{year + 9}", f"{year}/{year + 1}", number(chance.randint(5, 19)),
        f"{number(3)} {number(3)} {number(3)}", f"{number(2)} {number(3)} {number(3)}", f"{number(1)}.{number(8)}", f"{number(3)}.{number(3)}.{number(3)}", f"{number(1)}.{number(1)}.{number(2)}", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        f"{number(4)} {number(4)} {number(4)}", f"{number(5)}-{number(5)}", f"{word()} at {word()}. {word().title()}", f"{word()} at {word()}.{word()}", f"{word()} @ {word()}", f"{number(8)}-{number(4)}-{number(4)}-{number(12)}",
        f"v{number(1)}.{number(2)}.{number(1)}.{number(4)}", f"{number(3)}, {number(3)}, {number(4)}", f"({year}) {number(3)}-{number(3)}", f"{number(4)}-{number(4)}",
    )), None


def _places(texts: Iterator[str | None]) -> Iterator[tuple[str, str]]:
    """Text before and after every piece of plain personal data."""
    for text in texts:
        for span in plain_spans(text or ""):
            yield text[max(0, span.start - AROUND // 2) : span.start], text[span.stop : span.stop + AROUND // 2]


def train(docs: DataFrame, text: str = "text", max_rows: int = 2_000, examples: int = 1_500, seed: int = 1) -> PersonalDataModel:
    """Fit a model on the surroundings of plain personal data in about ``max_rows`` of the texts.

    Made-up values in ``examples`` such places teach it, the same in each run over the same
    rows. Without any such place the values stand alone.
    """
    def around(batches):
        for batch in batches:
            found = list(_places(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([side[i] for side in found], pa.string()) for i in (0, 1)], ["before", "after"])

    texts = bounded_sample(docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull()), max_rows)
    found = texts.mapInArrow(around, "before string, after string").distinct().orderBy(F.xxhash64("before", "after"), "before", "after").limit(examples)
    sides = [tuple(row) for row in found.collect()] or [("", "")]
    chance, prepared = random.Random(seed), []
    for i in range(examples):
        (before, after), (value, kind) = sides[i % len(sides)], _made_up(chance)
        announced = re.match(r"(?:phone|tel\.|call|tel:) ", value)
        start = len(before) + (announced.end() if announced else 0)
        prepared.append((before + value + after, Span(kind, start, len(before) + len(value)) if kind else None))
    model = PersonalDataModel()
    model.learn(prepared)
    model.weights = {key: weight for key, weight in model.weights.items() if weight}
    return model


def rewritten_spans(text: str, model: PersonalDataModel, plain: list[Span]) -> list[Span]:
    """What the model finds beside the plain spans; spans that overlap one of these are left out."""
    taken = sorted((span.start, span.stop) for span in plain)
    starts, stops = [start for start, _ in taken], [0, *accumulate((stop for _, stop in taken), max)]
    windows: list[list[int]] = []
    for place in _PLACE.finditer(text):
        if stops[bisect_right(starts, place.start())] < place.end():  # in no plain span
            start, stop = max(0, place.start() - AROUND), place.end() + AROUND
            if windows and start <= windows[-1][1]:
                windows[-1][1] = stop
            else:
                windows.append([start, stop])
    found = [Span(s.kind, s.start + start, s.stop + start) for start, stop in windows for s in model.best(text[start:stop])]
    return [s for s in found if stops[bisect_left(starts, s.stop)] <= s.start]


def find(docs: DataFrame, model: PersonalDataModel, keep: list[str], text: str = "text") -> DataFrame:
    """The personal data in every whole text, as (row, plain, rewritten).

    ``row`` is a struct of the columns ``keep``. The other two are arrays of (kind, start, stop),
    in characters and by kind and place. Plain spans of different kinds may overlap; rewritten ones
    overlap none. NULL and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    slim = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def search(batches):
        for batch in batches:
            plain, more = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                plain.append(plain_spans(text))
                more.append(sorted(rewritten_spans(text, shared.value, plain[-1]), key=lambda s: (KINDS.index(s.kind), s.start)))
            listed = [pa.array([[s._asdict() for s in spans] for spans in column], kind) for column in (plain, more)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *listed], ["row", "plain", "rewritten"])

    return slim.mapInArrow(search, T.StructType([slim.schema["row"], T.StructField("plain", spans), T.StructField("rewritten", spans)]))

"""Toxicity scores from a subsequence string kernel, a support vector machine and Nyström landmarks.

The kernel compares two strings by the letter triples they share as subsequences. Letters
of a triple may lie apart, at a price for each letter between them, so an insult still
resembles itself with other characters put in or an ending added. The landmarks are
strings learnt from labelled texts: those typical of toxic ones, and the harmless strings
most like them. A string is described by its kernel values with the landmarks (Nyström's
approximation), and a linear machine on these separates toxic from clean.

Besides single words, all runs of neighbouring words are compared by their joined letters, so
an insult is also seen when spaces or full stops part it, or when it has several words.
A sentence is as toxic as its most toxic string, and a document as its most toxic sentence;
the machine learns from that string of each labelled text. As both kernel and machine are
linear in the triples, the trained model is one weight per triple, whatever the number of
landmarks, and each distinct string is scored once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import SPACES, bounded_sample, stored

WINDOW = 12  # letters; longer strings are seen through windows that overlap by half
DECAY = 0.6  # weight of each letter skipped within a triple
LETTERS = 40
KNOWN_STRINGS = 250_000  # a worker remembers up to twice as many strings, in some 100 MB


#: A number from 1 for each letter (a-z have their own), 0 for other characters and padding.
_NUMBERS = np.array([0 if not chr(c).isalpha() else c - 96 if 97 <= c <= 122 else 27 + c % (LETTERS - 27) for c in range(1 << 16)])
_BLANK = np.array([chr(c).isspace() for c in range(1 << 16)])
_SPELT = re.compile(b"\x01{4,}")  # four or more words of one character in a row


def _codes(strings: list[str]) -> np.ndarray:
    """Strings as rows of ``WINDOW`` letter numbers."""
    padded = "".join(string.ljust(WINDOW, "\0") for string in strings).encode("utf-32-le", "replace")
    return _NUMBERS[np.minimum(np.frombuffer(padded, np.uint32), 0xFFFF)].reshape(-1, WINDOW)


@lru_cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All position triples of a string and their weights."""
    places = np.array(list(combinations(range(length), 3))).reshape(-1, 3)
    return places, DECAY ** (places[:, 2] - places[:, 0] - 2.0)


def _features(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Triples of strings of one length, and weights that are 0 for triples with a non-letter."""
    places, weights = _triples(length)
    one, two, three = (codes[:, places[:, k]] for k in range(3))
    return (one * LETTERS + two) * LETTERS + three, weights * ((one > 0) & (two > 0) & (three > 0))


def _norms(codes: np.ndarray) -> np.ndarray:
    """Square roots of each string's kernel value with itself."""
    gaps = np.subtract.outer(np.arange(codes.shape[1]), np.arange(codes.shape[1])) - 1.0
    step = np.where(gaps >= 0, DECAY ** np.maximum(gaps, 0), 0)  # from a later position back to an earlier one
    same = ((codes[:, :, None] == codes[:, None, :]) & (codes > 0)[:, :, None]).astype(float)
    ends = same
    for _ in range(2):
        ends = same * (step @ ends @ step.T)
    return np.sqrt(ends.sum((1, 2)))


def windows(string: str) -> list[str]:
    """The string itself, or the overlapping windows of a long one."""
    if len(string) <= WINDOW:
        return [string]
    return [string[i : i + WINDOW] for i in range(0, len(string) - WINDOW // 2, WINDOW // 2)]


def _triple_weights(landmarks: list[str], factors: np.ndarray) -> np.ndarray:
    """For each letter triple its weight in a sum of landmarks, each normalized and times its factor."""
    summed = np.zeros(LETTERS**3, np.float32)
    codes = _codes(landmarks)
    triples, weights = _features(codes, WINDOW)
    np.add.at(summed, triples, weights * (factors / np.maximum(_norms(codes), 1e-9))[:, None])
    return summed


def weigh(strings: list[str], *triple_weights: np.ndarray) -> np.ndarray:
    """For each string and each set of weights the sum of the string's normalized triples.

    Strings without three letters have 0.
    """
    found = np.zeros((len(strings), len(triple_weights)))
    table = np.stack(triple_weights, 1)  # a triple's weights lie together
    step = max(64, 2048 // len(triple_weights))
    by_length: dict[int, list[int]] = {}
    for i, string in enumerate(strings):
        by_length.setdefault(len(string), []).append(i)
    for length, members in by_length.items():
        for start in range(0, len(members) if length > 2 else 0, step):
            some = members[start : start + step]
            codes = _codes([strings[i] for i in some])[:, :length]
            triples, weights = _features(codes, length)
            weights = weights / np.maximum(_norms(codes), 1e-9)[:, None]
            found[some] = (weights.astype(np.float32)[:, None, :] @ table[triples])[:, 0]
    return found


def kernel(strings: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalized kernel values, strings by landmarks."""
    return weigh(strings, *(_triple_weights([mark], np.ones(1)) for mark in landmarks))


def strings(text: str | None) -> set[str]:
    """The distinct strings of a text to compare: its words, and words spelt out with spaces, in lower case."""
    words = (text or "").lower().split()
    lengths = bytes(map(min, map(len, words), repeat(2)))
    return {*words, *("".join(words[run.start() : run.end()]) for run in _SPELT.finditer(lengths))}


def joined(text: str | None, above: float, *triple_weights: np.ndarray) -> set[str]:
    """Runs of neighbouring words, joined, whose sum (see ``weigh``) may be higher than ``above`` and 0.

    A run begins with a word and ends with one, or after ``WINDOW`` letters. Only letters
    count: full stops are no borders, as they also stand between the letters of an insult.
    """
    characters = np.minimum(np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32), 0xFFFF)
    numbers = _NUMBERS[characters]
    places = np.flatnonzero(numbers)
    word = np.cumsum(_BLANK[characters])[places]
    border = np.concatenate([[True], word[1:] != word[:-1], [True]])  # before each letter, and at the end
    table = triple_weights[0] if len(triple_weights) == 1 else np.stack(triple_weights, 1)
    found = set()
    for begin in range(0, len(places), 1 << 14):
        size = min(len(places) - begin, (1 << 14) + WINDOW)
        letters = np.concatenate([numbers[places[begin : begin + size]], np.zeros(WINDOW, int)])
        firsts, seconds = letters[:size] * LETTERS**2, letters * LETTERS
        # For every first letter: the triples that begin there, and those of the whole run from there.
        own, run = np.zeros((2, size, *table.shape[1:]), np.float32)
        for span in range(2, WINDOW):
            ends = firsts + letters[span : span + size]
            own += np.float32(DECAY ** (span - 2)) * sum(table.take(ends + seconds[middle : middle + size], 0) for middle in range(1, span))
            run[:-1] = run[1:]
            run[-1] = 0
            run += own
            # A string's norm is least if no triple repeats.
            high = (run if run.ndim == 1 else run.max(1)) > max(above, 0) * np.sqrt((_triples(span + 1)[1] ** 2).sum()) * (1 - 1e-4)
            starts = begin + np.flatnonzero(high & border[begin : begin + size])
            starts = starts[starts + span < len(places)]
            for start in starts if span + 1 == WINDOW else starts[border[starts + span + 1]]:
                found.add("".join(map(chr, characters[places[start : start + span + 1]])))
    return found


@dataclass
class ToxicityModel:
    """Weights of the letter triples and an offset; a sum of 0 or more is toxic.

    With several sets of weights the largest sum counts.
    """

    weights: list[np.ndarray]
    offset: float
    recent: dict[str, float] = field(default_factory=dict, repr=False)
    older: dict[str, float] = field(default_factory=dict, repr=False)

    def sums(self, found: Collection[str]) -> dict[str, float]:
        """The sum of each string. Those scored lately are remembered, so that frequent ones are scored once."""
        known = {string: self.recent.get(string, self.older.get(string)) for string in found}
        new = [string for string, value in known.items() if value is None]
        if new:
            parts = [(i, part) for i, string in enumerate(new) for part in windows(string)]
            sums = np.full(len(new), -np.inf)
            np.maximum.at(sums, [i for i, _ in parts], weigh([part for _, part in parts], *self.weights).max(1) + self.offset)
            known.update(zip(new, sums.tolist()))
        if len(self.recent) > KNOWN_STRINGS:
            self.older, self.recent = self.recent, {}
        self.recent.update((string, value) for string, value in known.items() if len(string) <= 2 * WINDOW)
        return known

    def highest(self, texts: list[str | None]) -> list[float]:
        """The largest sum in each whole text; a text without strings has the offset alone."""
        found = [strings(text) for text in texts]
        sums = self.sums(set().union(*found))
        highest = [max(map(sums.__getitem__, f), default=self.offset) for f in found]
        runs = [joined(text, high - self.offset, *self.weights) for text, high in zip(texts, highest)]
        sums = self.sums(set().union(*runs))
        return [max(high, *map(sums.__getitem__, run)) if run else high for high, run in zip(highest, runs)]


def _highest(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str, name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row, and the largest sum in its text as ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*keep)
    slim = kept if text in keep else docs.select(*keep, text)  # no text travels twice
    place = slim.columns.index(text)

    def compute(batches):
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, len(whole), 500)):
            found = shared.value.highest(batch.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(found, pa.float64())], [*keep, name])

    return slim.mapInArrow(compute, T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())]))


def _witnesses(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """The most toxic strings of every labelled text, and how often each is one: (label, witness, value, n).

    Strings within a tenth of the highest sum count as well.
    """

    def compute(batches):
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, len(whole), 500)):
            rows = []
            whole_texts = batch.column("text").to_pylist()
            texts = [{part for string in strings(text) for part in windows(string)} or {""} for text in whole_texts]
            sums = model.sums(set().union(*texts))
            for parts, text in zip(texts, whole_texts):
                high = max(map(sums.__getitem__, parts))
                parts |= joined(text, high - 0.1 * abs(high) - model.offset, *model.weights)
            sums = model.sums(set().union(*texts))
            for label, parts in zip(batch.column("label").to_pylist(), map(sorted, texts)):
                margins = [sums[part] for part in parts]
                least = max(margins) - 0.1 * abs(max(margins))
                rows += [(label, part, margin) for part, margin in zip(parts, margins) if margin >= least]
            yield pa.RecordBatch.from_pydict(dict(zip(("label", "witness", "value"), map(list, zip(*rows)))))

    found = sample.select("label", "text").mapInArrow(compute, "label double, witness string, value double")
    return stored(found.groupBy("label", "witness").agg(F.max("value").alias("value"), F.count("*").alias("n")), "toxicity")


def _typical(sample: DataFrame, most: int) -> dict[str, float]:
    """Words and joined neighbours that toxic texts use far more than clean ones, without close variants, and how certain that is."""
    bad, good = (sample.where(F.col("label") == label).count() + 1 for label in (1, 0))
    plain = sample.select("label", F.split(F.lower("text"), SPACES).alias("words"), F.split(F.regexp_replace(F.lower("text"), "[^\\p{L}\\x20\\x09-\\x0D]", ""), SPACES).alias("letters"))
    run = lambda size: F.transform("letters", lambda _, i: F.substring(F.array_join(F.slice("letters", i + 1, size), ""), 1, WINDOW))
    words = plain.select("label", F.explode(F.array_distinct(F.concat("words", run(2), run(3), run(4)))).alias("word"))
    # Few of the many runs are in two toxic texts; only these are counted in all.
    words = words.join(F.broadcast(words.where("label = 1").groupBy("word").count().where("count >= 2").select("word")), "word")
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    usual = bad / (bad + good)
    # The log-likelihood ratio grows with both the number of texts and the purity.
    surprise = F.col("bad") * F.log(share / usual) + F.col("good") * F.log((1 - share + 1e-9) / (1 - usual))
    counted = (
        words.where(F.length("word").between(3, WINDOW)).groupBy("word")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .where((F.col("bad") >= 2) & (share > 2 * usual))
        .withColumn("sure", F.log1p(surprise))
        .orderBy(F.desc("sure"), "word")
        .limit(10 * most)
    )
    rows = counted.collect()
    alike = kernel([row.word for row in rows], [row.word for row in rows]) if rows else np.zeros((0, 0))
    chosen: list[int] = []
    for i in range(len(rows)):
        if len(chosen) < most and alike[i, i] > 0 and (alike[i, chosen] < 0.5).all():
            chosen.append(i)
    return {rows[i].word: rows[i].sure for i in chosen}


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = 6_000, landmarks: int = 48, rounds: int = 2, strictness: float = 3e-4) -> ToxicityModel:
    """Fit a model on texts labelled 1 (toxic) or 0.

    Uses about ``max_rows`` of the rows, chosen by a hash of their content, and each
    distinct text once; rows without a label or text teach nothing. If there is nothing to
    tell the labels apart, the model finds every text clean.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    usable = usable.select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
    sample = stored(bounded_sample(usable, max_rows).dropDuplicates(["text"]), "toxicity")
    typical = _typical(sample, landmarks)
    if not typical or not sample.where("label = 0").take(1):
        return ToxicityModel([np.zeros(LETTERS**3, np.float32)], -1.0)
    # At first the string closest to a typical one is picked, the more certain of those first.
    found = _witnesses(sample, ToxicityModel([_triple_weights([word], np.array([sure])) for word, sure in typical.items()], 0.0))
    similar = found.where("label = 0 and value > 0").orderBy(F.desc("value"), "witness").limit(landmarks)
    marks = [*typical] + [row.witness for row in similar.collect() if row.witness not in typical]

    # Nyström: coordinates in which plain products are the kernel between the landmarks.
    values, vectors = np.linalg.eigh(kernel(marks, marks))
    kept = values > 1e-3
    to_space = vectors[:, kept] / np.sqrt(values[kept])

    def describe(batches):
        for batch in batches:
            rows = kernel(batch.column("witness").to_pylist(), marks) @ to_space
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("n"), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["label", "n", "features"])

    for turn in range(rounds):
        # Both labels weigh the same in all.
        rows = found.select("label", (F.col("n") / F.sum("n").over(Window.partitionBy("label"))).alias("n"), "witness").mapInArrow(describe, "label double, n double, features array<double>")
        rows = stored(rows.withColumn("features", array_to_vector("features")), "toxicity")
        machine = LinearSVC(maxIter=30, tol=1e-4, regParam=strictness, standardization=False, weightCol="n").fit(rows)
        model = ToxicityModel([_triple_weights(marks, to_space @ machine.coefficients.toArray())], machine.intercept)
        if turn + 1 < rounds:  # learn also from what the machine takes for toxic in clean texts
            found = found.union(_witnesses(sample.where("label = 0"), model))
    # Long clean texts have many chances of a high sum: put the border where fewest texts are on the wrong side.
    ranked = sorted((row.score, row.label) for row in _highest(sample, model, ["label"], "text").collect())
    sums, labels = np.array(ranked).T
    wrong = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    between = np.concatenate([[sums[0] - 1], (sums[1:] + sums[:-1]) / 2, [sums[-1] + 1]])
    wrong[1:-1][np.diff(sums) == 0] = len(sums)  # no border between equal sums
    return ToxicityModel(model.weights, model.offset - float(between[np.argmin(wrong)]))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row and, as ``name``, the toxicity (0 to 1) of its whole text.

    NULL texts count as empty; these and texts without a word of three letters are clean.
    """
    return _highest(docs, model, keep, text, name).withColumn(name, 1 / (1 + F.exp(-4 * F.col(name))))

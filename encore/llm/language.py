"""Language identification in two steps: the language family first, then the language within it.

Both steps use one-versus-one linear support vector machines over the byte trigrams
of a text. Separating families first leaves each machine within a family only
the few traits that tell close relatives apart, and a text meets only its own family's.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import result_names, stored

#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
BUCKETS = 8192
#: A-Z become lower case, other ASCII that is no letter a space; bytes of other letters stay.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 97 and b not in range(123, 128) else 32 for b in range(256)], np.int32)


def trigrams(data: bytes) -> np.ndarray:
    """The bucket of the trigram at every byte of a text but the last two."""
    folded = _FOLD[np.frombuffer(data, np.uint8)]
    return (folded[:-2] * 10_007 + folded[1:-1] * 211 + folded[2:] * 3) & (BUCKETS - 1)


def _profile(text: str | None) -> np.ndarray:
    """The square root of each bucket's share in a text, so that every text has length 1, and no frequent trigram rules."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data) - 2, 1 << 20):
        counts += np.bincount(trigrams(data[start : start + (1 << 20) + 2]), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


@F.udf(VectorUDT())
def _features(text):
    profile = _profile(text)
    used = np.flatnonzero(profile)
    return SparseVector(BUCKETS, used, profile[used])


@dataclass
class LanguageModel:
    """Languages by family, and a column of ``weights`` with its offset for each decision."""

    families: list[tuple[str, ...]]
    decisions: dict[tuple, int]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how sure the closest decision on the way was, from 0.5 to 1."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return "und", 0.0
        margins = _profile(text) @ self.weights + self.offsets
        family, one = self._choose(self.families, margins)
        lang, two = self._choose([(code,) for code in family], margins)
        return lang[0], float(1 / (1 + np.exp(-min(one, two, 30.0))))

    def _choose(self, sides: list[tuple], margins: np.ndarray) -> tuple[tuple, float]:
        """The side that wins most decisions (then the clearest ones), and its narrowest win."""
        votes = {side: [0, 0.0, np.inf] for side in sides}
        for pair in combinations(sides, 2):
            margin = margins[self.decisions[pair]]
            won = votes[pair[0] if margin >= 0 else pair[1]]
            won[:] = won[0] + 1, won[1] + abs(margin), min(won[2], abs(margin))
        best = max(sides, key=lambda side: votes[side][:2])
        return best, votes[best][2]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_each: int = 1_000) -> LanguageModel:
    """Fit all decisions on labelled texts.

    Uses about ``rows_each`` rows of every language, chosen by a hash of their content, and
    all rows of a language that has no more; rows without a language or text teach nothing.
    Without any labelled text, the model finds every text ``und``.
    """
    usable = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    usable = usable.where(F.col("text").rlike("\\p{L}"))
    share = usable.groupBy("lang").agg((rows_each / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("lang", "text"), F.lit(1 << 52)) / (1 << 52)
    sample = usable.join(F.broadcast(share), "lang").where(chance < F.col("share"))
    sample = stored(sample.select("lang", _features("text").alias("features")), "language")
    sample = sample.coalesce(2)  # small enough for one short task or two in each of the many steps
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, tuple[str, ...]] = {}
    for row in sample.select("lang").distinct().orderBy("lang").collect():
        name = family.get(row.lang, row.lang)
        groups[name] = (*groups.get(name, ()), row.lang)
    families = list(groups.values())
    pairs = dict.fromkeys([*combinations(families, 2), *(pair for g in families for pair in combinations([(code,) for code in g], 2))])
    weights, offsets = np.zeros((BUCKETS, len(pairs))), np.zeros(len(pairs))
    for column, (one, two) in enumerate(pairs):
        rows = sample.where(F.col("lang").isin(*one, *two)).select("features", F.col("lang").isin(*one).cast("double").alias("label"))
        machine = LinearSVC(maxIter=30, tol=1e-3, regParam=1e-4, standardization=False).fit(rows)
        weights[:, column], offsets[column] = machine.coefficients.toArray(), machine.intercept
    return LanguageModel(families, {pair: column for column, pair in enumerate(pairs)}, weights, offsets)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred`` and ``score`` of its whole text.

    Texts that are NULL or hold no letter are ``und`` with score 0. A result whose name a
    column in ``keep`` has already gets underscores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lang_pred, score = result_names(docs, keep, "lang_pred", "score")
    slim = docs.select(*keep, F.col(text).alias(score))
    schema = T.StructType([*slim.schema.fields[:-1], T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())])

    def compute(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.columns[-1]]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return slim.mapInArrow(compute, schema)

"""Vector codes, differences between sources and personal data against plain Python."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import divergence, personal, queries, vector_codes


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with ties, copies, NULLs and values that are not finite."""
    chance = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(chance.normal(size=16), 1)], i % 3 or None) for i in range(200)]
    rows += [(200 + i, rows[7][1], 9) for i in range(150)]
    rows += [(400, None, 1), (401, [1.0] * 15 + [None], 1), (402, [float("nan")] * 16, 1), (403, [float("inf")] * 16, None), (-5, [0.0] * 16, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def brute_force_codes(rows, rounds=6):
    numbers = np.floor(4096 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int).reshape(len(rows), 8, -1)
    books = numbers[:16].swapaxes(0, 1).copy()
    squares = lambda: ((numbers[:, :, None] - books) ** 2).sum(-1)
    for _ in range(rounds):
        nearest = squares().argmin(2)
        for part, entry in itertools.product(range(8), range(books.shape[1])):
            own = numbers[nearest[:, part] == entry, part]
            books[part, entry] = own.sum(0) // len(own) if len(own) else books[part, entry]
    return squares().argmin(2), squares().min(2).sum(1), books


def test_vector_codes_equal_brute_force(vectors):
    rows = sorted((r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding))
    codes, errors, books = brute_force_codes(rows)
    coded, found_books = vector_codes.compress(vectors, ["vec_id"])
    assert {r.row.vec_id: (r.codes, r.error) for r in coded.collect()} == {i: (codes[n].tolist(), errors[n]) for n, (i, _) in enumerate(rows)}
    assert (found_books == books).all()


def test_vector_query_sums_errors_by_label(spark, vectors, tmp_path):
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.coded_vectors(spark, str(tmp_path)).collect()
    labels = {r.vec_id: r.label for r in vectors.collect()}
    totals = Counter()
    for row in found:
        totals[labels[row.vec_id]] += row.error
    assert len(found) == 351 and all(r.label_error == totals[labels[r.vec_id]] and re.fullmatch("(0[0-9a-f]){8}", r.code) for r in found)


def test_few_short_or_no_vectors(spark, vectors):
    few = spark.createDataFrame([(1, [0.5]), (1, [0.25]), (None, []), (2, [1e30])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(few, ["vec_id"])
    assert coded.count() == 4 and books.shape == (8, 4, 1) and {r.error for r in coded.collect()} == {0}
    coded, books = vector_codes.compress(vectors.where("false"), ["vec_id"])
    assert coded.count() == 0 and books.size == 0


@pytest.mark.parametrize("bits,axes", [(4, 2), (2, 3), (1, 5)])
def test_neighbours_on_the_hilbert_curve_touch(bits, axes):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = vector_codes.hilbert_places(points, bits)
    assert sorted(places) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(1) == 1).all()


def brute_force_audit(rows, least):
    """Distances over all kept terms of each language, in Python's exact integers."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    used, documents, expected = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}
        sources = {s: shares(c) for (l, s), c in used.items() if l == lang}
        whole = shares(sum((c for (l, _), c in used.items() if l == lang), Counter()))
        for source, own in sources.items():
            pairs = [(-sum(distance(own[t], other[t]) for t in kept), item.encode()) for item, other in sources.items() if item != source]
            terms = [(-distance(own[t], whole[t]), t.encode()) for t in kept if used[lang, source][t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                expected += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(expected)


def test_source_divergence_equals_brute_force(spark, odd_docs):
    chance = random.Random(4)  # made-up words, many copies, terms with marks and letters of other scripts
    words = ["Über", "straße", "a", "The", "THE", "don't", "x1y", "日本", "é", "ÉÉ", "end.", *(f"w{chr(97 + i)}" for i in range(20))]
    texts = [" ".join(chance.choices(words, k=chance.randint(0, 30))) for _ in range(60)]
    rows = [(chance.choice(["en", "de", None, ""]), chance.choice(["s1", "s2", "s3", None]), chance.choice(texts)) for _ in range(400)]
    rows += [("en", "s1", "the copy of a text")] * 500 + [("en", "s2", "the copy of a text"), ("fr", "alone", "word"), ("en", "quiet", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit(1))
    assert sorted(map(tuple, divergence.audit(docs).collect())) == brute_force_audit(rows, 10)
    odd = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, divergence.audit(odd_docs, least_documents=2).collect())) == brute_force_audit(odd, 2)
    assert divergence.audit(docs.where("false")).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force_spans(text):
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            double = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            fits = {
                "email": True, "ip": all(int(n or 0) < 256 for n in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and double % 10 == 0, "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                yield kind, *match.span()


@pytest.mark.parametrize("letters", ["a.@-%", "a1.@ +", "012. -", "0123456789", "0+1 ()-."])
def test_plain_personal_data_equals_patterns(letters):
    chance = random.Random(letters)
    for _ in range(3000):
        text = "".join(chance.choices(letters, k=chance.randint(0, 40)))
        assert [tuple(s) for s in personal.plain_spans(text)] == list(brute_force_spans(text)), text


@pytest.fixture(scope="module")
def model(spark):
    # Made-up people and numbers.
    texts = ["write to jane.doe@mail.example.com about it", "the number is +1 (212) 555-0199 in the office", "no one is here", None]
    return personal.train(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_rewritten_personal_data_is_found(model):
    """Values that the model has not seen: made-up ones, and harmless numbers."""
    chance, right, missed, wrong = random.Random(77), 0, [], 0
    for _ in range(500):
        value, kind = personal._made_up(chance)
        text = f"Then they said {value} and left."
        found = personal.rewritten_spans(text, model, [])
        if kind and [s.kind for s in found] == [kind] and text[found[0].start : found[0].stop] in value:
            right += 1
        elif kind:
            missed.append((value, found))
        wrong += bool(found) and not kind
    assert len(missed) <= 0.05 * right and wrong <= 3, missed


@pytest.mark.parametrize("text,found", [
    ("ask john dot smith at site dot org today", ["john dot smith at site dot org"]), ("or (415) 555-0132, later", ["(415) 555-0132"]), ("from 10[.]0[.]0[.]7 on", ["10[.]0[.]0[.]7"]),
    ("born 12.05.1999, at home. Then", []), ("between 1990-2005 and 2024-01-05 10:30", []), ("order 48392019 of 1,234,567", []), ("", []),
])
def test_rewritten_examples(model, text, found):
    assert [text[s.start : s.stop] for s in personal.rewritten_spans(text, model, personal.plain_spans(text))] == found


def test_personal_data_of_documents(spark, odd_docs, model, tmp_path):
    made_up = [(50, "Mail a@b.co, +1 212 555 0199 or 4111 1111 1111 1111; é 10.0.0.1"), (51, "call (212) 555-0199 or a@b.co"), (52, None)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id long, text string"))
    found = personal.find(docs.withColumn("plain", F.lit(1)), model, ["doc_id", "text", "plain"])
    rows = found.collect()
    assert len(rows) == docs.count() and all([tuple(s) for s in r.plain] == list(brute_force_spans(r.row.text or "")) for r in rows)
    assert personal.find(docs.where("false"), model, ["doc_id"]).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.personal_spans(spark, str(tmp_path)).where("doc_id = 50").first()
    spans = ",".join(":".join(map(str, s)) for s in brute_force_spans(made_up[0][1]))
    assert row[1:] == (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)

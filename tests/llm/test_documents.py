"""The corpus operations against plain Python on small and odd tables."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import decontamination, language, mixing, quality, secrets, simhash, substrings, tokens
from encore.llm.common import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_near_duplicates_equal_all_pairs(odd_docs, no_docs):
    def fingerprint(text):
        words = WORD.findall(lower(text))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    docs = [(r.doc_id, fingerprint(r.text)) for r in odd_docs.collect()]
    groups = [{f} for f in {f for _, f in docs}]
    for a in {f for _, f in docs}:
        near = [g for g in groups if any((a ^ b).bit_count() <= 4 for b in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    least = {f: min((i for i, x in docs if x in g and i is not None), default=None) for g in groups for f in g}
    found = simhash.near_duplicates(odd_docs).select("doc_id", "fingerprint", "component_id")
    assert rows(found) == sorted(((i, f - (1 << 64) if f >> 63 else f, least[f]) for i, f in docs), key=str)
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize("distance,linked", [(1, True), (4, True), (5, False)])
def test_fingerprints_link_up_to_four_bits(spark, distance, linked):
    far = sum(1 << (13 * k) for k in range(distance))
    prints = spark.createDataFrame([(0,), (far if far < 1 << 63 else far - (1 << 64),)], "fingerprint long")
    assert (simhash.near_links(prints).count() == 1) is linked


def test_secrets_are_found_scanned_once_and_masked(spark, odd_docs, no_docs):
    ledger = secrets.scan(odd_docs, spark.createDataFrame([], secrets.LEDGER_SCHEMA)).cache()
    assert ledger.count() == odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in secrets.findings(odd_docs, ledger, ["doc_id"]).collect()}
    assert found[7] == [("assign", 0, 21)]
    assert found[8] == [("assign", 0, 21), ("access", 24, 41), ("hex", 42, 82)]
    assert not any(found[i] for i in found if i not in (7, 8))
    assert secrets.scan(odd_docs, ledger).count() == 0
    assert secrets.scan(odd_docs, ledger, rules_version="2").count() == ledger.count()
    assert secrets.scan(no_docs, ledger).count() == 0
    masked = secrets.redact(odd_docs, ledger)
    assert masked.columns == odd_docs.columns and masked.count() == odd_docs.count()
    assert masked.where("doc_id = 7").first().text == "[removed]' end"


def test_a_stored_ledger_grows_by_new_contents_alone(spark, odd_docs, tmp_path):
    path, old = str(tmp_path / "ledger"), odd_docs.where("doc_id < 8")
    first = secrets.extend_ledger(old, path).collect()
    whole = secrets.extend_ledger(odd_docs, path).collect()
    assert len(whole) == len({r.blob for r in whole}) == odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count() > len(first)
    new = secrets.scan(odd_docs, spark.createDataFrame(first, secrets.LEDGER_SCHEMA)).collect()
    assert {r.blob for r in new}.isdisjoint(r.blob for r in first) and len(new) == len(whole) - len(first)
    assert secrets.extend_ledger(old, path).count() == len(whole)


def test_names_of_results_make_way_for_kept_columns(spark, odd_docs):
    docs = odd_docs.withColumns({"spans": F.lit(1), "blob": F.lit(2), "kept": F.lit(3), "document": F.lit(4), "row": F.lit(5)})
    ledger = secrets.scan(docs, spark.createDataFrame([], secrets.LEDGER_SCHEMA))
    found = secrets.findings(docs, ledger, docs.columns)
    assert found.columns == [*docs.columns, "spans_"] and found.where("spans = 1 and blob = 2").count() == docs.count()
    left = substrings.remove_repeats(docs, docs.columns)
    assert left.columns == [*docs.columns, "n_words", "n_removed", "kept_"]
    assert left.where("kept = 3 and document = 4 and row = 5").count() == docs.count()
    taken = docs.select("doc_id", "text", *(F.lit(6).alias(n) for n in ("fingerprint", "n_tokens", "score", "lang_pred")))
    model = language.LanguageModel([], {}, np.zeros((1, 0)), np.zeros(0))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [
        (simhash.fingerprints(taken, taken.columns), ["fingerprint_"]),
        (tokens.count_tokens(taken, tokenizer, taken.columns), ["n_bytes", "n_tokens_"]),
        (language.identify(taken, model, taken.columns), ["lang_pred_", "score_"]),
    ]
    for found, names in results:
        assert found.columns == [*taken.columns, *names]
        assert found.where("fingerprint = 6 and n_tokens = 6 and score = 6 and lang_pred = 6").count() == docs.count()


def test_the_sketch_grows_with_the_texts_up_to_its_bound():
    assert substrings.sketch_cells(0) == substrings.sketch_cells(500 << 20) == 1 << 26
    assert substrings.sketch_cells(3 << 30) == 1 << 29 == substrings.sketch_cells(100 << 40)


def test_repeated_runs_equal_plain_search(odd_docs, no_docs):
    docs = [(r.doc_id, WORD.findall(r.text or "")) for r in odd_docs.collect()]
    first = {}
    for i, words in docs:
        for k in range(len(words) - 49) if i is not None else []:
            run = tuple(words[k : k + 50])
            first[run] = min(i, first.get(run, i))
    expected = []
    for i, words in docs:
        starts = [k for k in range(len(words) - 49) if i is not None and first[tuple(words[k : k + 50])] < i]
        gone = {k + j for k in starts for j in range(50)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert rows(substrings.remove_repeats(odd_docs, ["doc_id"])) == sorted(expected, key=str)
    # A sketch that is far too small loses nothing.
    assert rows(substrings.remove_repeats(odd_docs, ["doc_id"], cells=64)) == sorted(expected, key=str)
    assert substrings.remove_repeats(no_docs, ["doc_id"]).count() == 0


def test_leaks_of_long_and_short_items(spark, odd_docs, no_docs):
    items = [(1, "ten words of the benchmark item are hidden here in"), (2, "STRASSE"), (3, "the same"), (4, None), (5, "?!")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.document: (r.n_hit, r["items"]) for r in decontamination.leaks(odd_docs, items).collect()}
    keys = {r.doc_id: r.k for r in odd_docs.where("doc_id in (13)").select("doc_id", decontamination.text_key("doc_id", "text").alias("k")).collect()}
    assert found[keys[13]] == (10, ["1"])
    assert sorted(found.values()) == [(2, ["3"]), (10, ["1"])]
    assert decontamination.without_leaks(odd_docs, items).count() == odd_docs.count() - 2
    assert decontamination.leaks(no_docs, items).count() == 0
    assert decontamination.leaks(odd_docs, items.where("false")).count() == 0


@pytest.mark.parametrize("in_item, in_doc", [
    ("one two three four École Über seven eight nine ten", "one two three four École Über seven eight nine ten"),
    ("α β γ δ ΟΔΟΣ.ΝΟΜΟΣ.η θ ι κ", "α β γ δ ΟΔΟΣ, ΝΟΜΟΣ, η θ ι κ"),  # the lower case of a last sigma depends on what follows
])
def test_leaks_with_capitals_beyond_ascii(spark, in_item, in_doc):
    a, b, c, d = (" ".join(f"{side}{i}" for i in range(20)) for side in "abcd")
    items = spark.createDataFrame([(1, f"{a} {in_item} {b}")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{c} {in_doc} {d}")], "doc_id long, text string")
    assert [(r.n_hit, r["items"]) for r in decontamination.leaks(docs, items).collect()] == [(10, ["1"])]


def test_quality_measures_equal_plain_counts(odd_docs):
    expected = []
    for r in odd_docs.collect():
        text = r.text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected.append((r.doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)))
    found = odd_docs.select("doc_id", quality.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    assert rows(found) == sorted(expected, key=str)


def test_the_order_of_rules_does_not_change_who_is_rejected(odd_docs):
    rules = quality.default_rules(F.col("text"))
    order = quality.cascade_order(odd_docs, rules)
    assert sorted(order) == sorted(rules)
    verdicts = [odd_docs.select("doc_id", quality.verdict(rules, o).isNull()) for o in (order, order[::-1])]
    assert rows(verdicts[0]) == rows(verdicts[1])


def test_sources_reach_their_targets(spark, no_docs):
    texts = [(i, "w " * (i % 7 + 1), ["a", "b", "c", None][min(i % 10, 3)]) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = mixing.allot(docs, word_count(F.col("text")), F.col("source"), slice_rows=100).cache()
    by_source = mixed.groupBy("row.source", "target").agg(F.sum(F.col("size") * F.size("finishes")).alias("taken"), F.max(F.size("finishes")).alias("most"))
    for r in by_source.collect():
        assert abs(r.taken - r.target) <= 8 and r.most <= 3
    assert rows(mixing.mix(docs).select("doc_id")) == rows(mixing.mix(docs).select("doc_id"))
    assert mixing.mix(no_docs).count() == 0

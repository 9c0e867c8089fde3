"""Token counts, models on held-out texts, and archives damaged on purpose."""

import base64
import gzip
import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from encore.llm import language, toxicity, warc
from encore.llm.tokens import TokenTransducer


def test_transducer_counts_what_the_tokenizer_gives():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        transducer = TokenTransducer(file.read())
    assert isinstance(transducer.tokenizer, sentencepiece.SentencePieceProcessor)
    dice = random.Random(1)
    texts = ["", " ", "a  b ", "<s>x</s>", "①① ①", " " * 40 + "x", "ab" * 3000, "\x00\n\n b"]
    texts += ["😀" * 5000, "\ufffd" * 5000, "word" + "█" * 5000 + "."]  # made-up runs that no token joins
    texts += ["".join(dice.choice("aàe  tнh\n①▁=/-.0") for _ in range(dice.randint(1, 60))) for _ in range(500)]
    for text in texts:
        expected = len(transducer.tokenizer.encode(text))
        assert transducer.count(text) == expected
        assert transducer.count(text, chunk_chars=7) == expected


def test_kernel_tolerates_gaps_and_inserted_characters():
    values = toxicity.kernel(["villain", "vil-lain", "vilxlain", "weather"], ["villain"])[:, 0]
    assert values[0] == pytest.approx(1) and values[1] > 0.7 and values[2] > 0.6 and values[3] < 0.1


def test_toxicity_and_language_on_texts_not_trained_on(spark):
    dice = random.Random(2)
    sound = {"en": ["th", "ing", "er", "ly"], "de": ["sch", "ung", "ei", "ß"], "es": ["ción", "os", "ue", "ll"]}

    def text(lang, toxic):  # invented words; "grumbolt" stands for an insult
        words = ["".join(dice.choices(sound[lang], k=3)) for _ in range(30)] + ["grumbolt"] * toxic
        return " ".join(dice.sample(words, len(words)))

    made = [(i, text(lang, i % 4 == 0), lang, int(i % 4 == 0)) for i in range(240) for lang in sound]
    docs = spark.createDataFrame(made, "doc_id int, text string, lang string, toxic int")
    model = toxicity.train(docs.where("doc_id < 160"))
    scored = toxicity.score(docs.where("doc_id >= 160"), model, ["toxic"])
    assert scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() <= 5
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "a grum-bolt")], "doc_id int, text string")
    assert [r.score >= 0.5 for r in toxicity.score(odd, model, ["doc_id"]).orderBy("doc_id").collect()] == [False, False, False, True]
    found = language.identify(docs.where("doc_id >= 160"), language.train(docs.where("doc_id < 160")), ["lang"])
    assert found.where("lang != lang_pred").count() <= 5
    assert {r.lang_pred for r in language.identify(odd.where("doc_id < 4"), language.train(docs), ["doc_id"]).collect()} == {"und"}


def test_insults_parted_by_spaces_and_of_several_words(spark):
    dice = random.Random(4)

    def text(*insult):  # invented words; "grumbolt" and "zaf quo wim" stand for insults, whose words are harmless alone
        words = ["".join(dice.choices(["th", "ing", "er", "ly", "en"], k=3)) for _ in range(30)] + ["zaf", "quo", "wim"][: dice.randint(0, 3)]
        dice.shuffle(words)
        return " ".join([*words[:9], *insult, *words[9:]])

    made = [(text(*{0: ["grumbolt"], 4: ["zaf quo wim"]}.get(i % 8, [])), int(i % 4 == 0)) for i in range(480)]
    model = toxicity.train(spark.createDataFrame(made, "text string, toxic int"))
    for insult in ("grumbolt", "grum bolt", "gr umb olt", "g. r. u. m. b. o. l. t.", "zaf quo wim"):
        assert sum(high >= 0 for high in model.highest([text(insult) for _ in range(20)])) >= 19, insult
    assert sum(high >= 0 for high in model.highest([text() for _ in range(100)])) <= 5


def test_archives_come_back_whole_and_damage_costs_only_the_damaged_record(spark, tmp_path):
    pages = [(1, "http://a", "<p>one</p>"), (2, None, None), (3, "http://c", "<p>one</p>"), (4, "http://d\n", "é" * 1000), (5, "e", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    written = warc.write_pages(pages, str(tmp_path)).cache()
    records = {r.record_id: r for r in warc.read_archives(written).collect()}
    assert len(records) == 5 and not any(r.type == "gap" for r in records.values())
    assert records["<urn:page:3>"].refers_to == "<urn:page:1>" and records["<urn:page:3>"].payload_bytes == 10
    assert records["<urn:page:4>"].payload.decode() == "é" * 1000

    with open(written.first().path.removeprefix("file:"), "rb") as file:
        data = file.read()
    whole = list(warc.salvage(data))
    middle = whole[len(whole) // 2]
    broken = bytearray(data)
    broken[(middle["start"] + middle["stop"]) // 2] ^= 0xFF  # made-up damage inside one record
    found = list(warc.salvage(bytes(broken)))
    assert [r["record_id"] for r in found if r["type"] != "gap"] == [r["record_id"] for r in whole if r is not middle]
    assert [(r["start"], r["stop"]) for r in found if r["type"] == "gap"] == [(middle["start"], middle["stop"])]
    assert [r["type"] for r in warc.salvage(data[:-5])][-1] == "gap" and list(warc.salvage(b"")) == []


def test_a_lost_page_stops_the_job(spark, tmp_path):
    pages = spark.createDataFrame([(i, "a", "text" * i) for i in range(5)], "page_id long, url string, html string").coalesce(1)
    written = warc.write_pages(pages, str(tmp_path)).cache()
    assert warc.intact(warc.read_archives(written)).count() == 5
    path = written.first().path.removeprefix("file:")
    with open(path, "r+b") as file:  # made-up damage
        file.truncate(os.path.getsize(path) - 5)
    assert warc.read_archives(written).where("type = 'gap'").count() == 1
    with pytest.raises(Exception, match="damaged archive"):
        warc.intact(warc.read_archives(written)).collect()


def test_pages_with_very_long_urls_come_back(spark, tmp_path):
    url = "data:," + "x" * 100_000
    pages = spark.createDataFrame([(1, url, "<p>one</p>"), (2, "http://b", "<p>one</p>")], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_pages(pages, str(tmp_path)).cache()).collect()
    assert {(r.type, r.uri, r.payload_bytes) for r in records} == {("response", url, 10), ("revisit", "http://b", 10)}


def test_damage_inside_a_member_costs_only_the_damaged_record():
    dice = random.Random(3)
    texts = [dice.randbytes(30_000).hex().encode() for _ in range(3)]
    records = [
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(text).digest()).decode()}\r\n"
        f"Content-Length: {len(text)}\r\n\r\n".encode() + text + b"\r\n\r\n"
        for i, text in enumerate(texts)
    ]
    ids = lambda data: [r.get("record_id") or r["type"] for r in warc.salvage(data)]
    one, two, three = records
    damaged = two[:-100] + b"?" + two[-99:]  # made-up damage before packing
    after = gzip.compress(records[0])
    found = list(warc.salvage(gzip.compress(one + damaged + three) + after))
    assert [r.get("record_id") or r["type"] for r in found] == ["<0>", "gap", "<2>", "<0>"]
    assert (found[1]["inner_start"], found[1]["inner_stop"]) == (len(one), len(one + two))

    whole = gzip.compress(b"".join(records))
    assert ids(whole) == ["<0>", "<1>", "<2>"]
    cut = list(warc.salvage(whole[:-1000] + after))  # the member's end is missing
    assert [r.get("record_id") or r["type"] for r in cut] == ["<0>", "<1>", "gap", "<0>"]
    assert cut[1]["stop"] == cut[2]["start"] and cut[2]["stop"] == cut[3]["start"] == len(whole) - 1000
    assert ids(whole[:-1000]) == ["<0>", "<1>", "gap"]
    assert ids(whole[:-8] + bytes(8)) == ["<0>", "<1>", "<2>", "gap"]  # only the checksum is wrong
    assert ids(after[:-8] + bytes(8)) == ["gap"]


def test_rare_languages_are_learnt_from_large_tables(spark):
    rows = [(f"the thing number {i}", "en") for i in range(3000)] + [("der schöne Weg", "de"), ("die Straße", "de")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), rows_each=20)
    assert sorted(code for family in model.families for code in family) == ["de", "en"]
    assert model.predict("die schöne Straße")[0] == "de"

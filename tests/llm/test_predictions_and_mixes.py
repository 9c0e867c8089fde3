"""Languages, source mixes and quality rules on invented edge cases."""

import pytest
from pyspark.sql import functions as F

from encore.llm import language, mixing, quality, queries
from encore.llm.common import bounded_sample


def test_no_language_is_learnt_from_nothing(spark, odd_docs, no_docs):
    model = language.train(no_docs)
    assert {tuple(r) for r in language.identify(odd_docs, model, []).collect()} == {("und", 0.0)}
    assert language.identify(no_docs, model, ["doc_id"]).count() == 0


def test_numerals_are_no_letters(spark):
    rows = [("a text in one language", "en"), ("ein anderer Satz mit Wörtern", "de")] * 5
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(text)[0] for text in ("½ ² ①", "12:30 _", "", None)] == ["und"] * 4
    assert model.predict("ein anderer")[0] == "de"


def test_sources_miss_their_target_by_half_a_document_at_most(spark, tmp_path):
    sizes = [(f"s{i % 4}", 1 + (i * 7919) % 400) for i in range(300)] + [("s1", 3000), (None, 10), (None, 0)]
    rows = [(i, " ".join(["word"] * size), source) for i, (source, size) in enumerate(sizes)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.source_mix(spark, str(tmp_path))
    largest = max(size for _, size in sizes)
    for row in found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect():
        assert abs(row.taken - row.target) <= row.largest / 2 + largest / 2 * row.target / sum(s for _, s in sizes) + 1
    assert found.where("taken > 3 * size").count() == 0


@pytest.mark.parametrize("text", ["यह एक साधारण हिंदी वाक्य है जो किसी नियम को नहीं तोड़ता", "这是一个没有空格的普通中文句子它不违反任何规则而且相当长", "ประโยคภาษาไทยธรรมดานี้ไม่มีช่องว่างระหว่างคำ"])
def test_rules_accept_all_scripts(spark, text):
    rules = quality.default_rules(F.col("text"))
    found = spark.createDataFrame([(text,)], "text string").select(quality.verdict(rules, list(rules)).alias("rule")).first()
    assert found.rule is None


def test_small_shares_are_sampled_exactly(spark):
    sizes = [bounded_sample(spark.range(20_000_000), rows).count() for rows in (15, 2_000)]
    assert 3 <= sizes[0] <= 40 and 1_800 <= sizes[1] <= 2_200

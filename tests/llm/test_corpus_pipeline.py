"""All stages of the corpus pipeline over small invented documents, and over none."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def made_up_tables(spark, folder, documents):
    chance = random.Random(8)  # invented words; "blorgh" plays the insult
    words = ["river", "stone", "market", "letter", "winter", "garden", "silver", "window", "morning", "teacher", "bridge", "paper"]
    text = lambda: " ".join(f"{chance.choice(words)}{chance.choice(['', 's', 'ly', 'er'])}" for _ in range(60))
    passage = "the quick survey of seven northern harbours found only four lighthouses still lit"
    rows = [(i, text() + (" you blorgh" if i % 5 == 0 else ""), "en", f"s{i % 3}") for i in range(200)]
    rows += [(200, rows[1][1], "en", "s1"), (201, f"{text()} {passage} {text()}", "en", "s2"), (202, text() + " password = 'abcdefgh123'", "en", "s0"), (203, None, None, None), (204, "", "en", "s0")]
    table = spark.createDataFrame([(i, t, lang, source, len(t or ""), 0.5) for i, t, lang, source in rows if documents], COLUMNS)
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(150) if documents]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return table


def test_stages_on_small_documents(spark, tmp_path):
    docs = made_up_tables(spark, tmp_path, True)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert [f.name for f in docs.schema] == [c.split()[0] for c in COLUMNS.split(", ")]
    clean = {i for i in range(200) if i % 5} | {200, 201, 202, 203, 204}
    assert set(kept["toxicity"]) == clean
    assert set(kept["near duplicates"]) == clean - {200, 204}  # an empty text is a copy of a missing one
    assert set(kept["benchmark decontamination"]) == clean - {200, 201, 204}
    assert "abcdefgh123" not in kept["secrets"][202] and kept["secrets"][1] == kept["toxicity"][1]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_stages_without_documents(spark, tmp_path):
    made_up_tables(spark, tmp_path, False)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

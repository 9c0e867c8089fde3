"""The corpus operations over a folder of tables, each returning one row per document or page."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, divergence, language, mixing, personal, quality, secrets, simhash, substrings, tokens, toxicity, vector_codes, warc
from encore.llm.common import bounded_sample, spread, stored, word_count
from encore.sources.tables import fresh_location, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, f"{name}.parquet"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) of every document and the smallest doc_id it is linked to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets found in every document: counts by kind, and their spans with a digest.

    With a ``ledger_path`` that earlier runs have used, only new contents are scanned.
    """
    docs = _table(spark, folder, "documents")
    ledger = secrets.extend_ledger(docs, ledger_path or fresh_location(spark, "secrets"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    return secrets.findings(docs, ledger, ["doc_id"]).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = tokens.count_tokens(_table(spark, folder, "documents"), model, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix to target weights takes of every document."""
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mixing.allot(stored(sized, "mix"), F.col("size"), F.col("source"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("finishes")).alias("taken"))


def _fold(folds: int):
    """Which of so many parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of every fifth."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(toxic_examples(docs.where(_fold(5) != 0), _table(spark, folder, "labels")))
    scored = toxicity.score(docs, model, ["doc_id"])
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_examples(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> DataFrame:
    """Texts with their label ``toxic``, of about ``max_rows`` labelled documents."""
    labelled = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most some 6,000 ids, so that the texts need not move to find theirs.
    chosen = stored(bounded_sample(labelled, max_rows), "labels")
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not learnt from every fourth."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    found = language.identify(docs, model, ["doc_id"])
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark, and the items these come from."""
    docs = _table(spark, folder, "documents")
    found = stored(decontamination.leaks(docs, _table(spark, folder, "benchmark")), "leaks")
    counted = docs.select(
        "doc_id",
        decontamination.text_key("doc_id", "text").alias("document"),
        F.size(decontamination.words(F.col("text"), F.lower)).cast("long").alias("n_words"),
    )
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "document", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept.

    Too short and too repetitive texts fail at once; the other rules run as a cascade.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.default_rules(F.col("text"))
    order = quality.cascade_order(docs, rules)
    measured = docs.select("doc_id", "text", quality.measures(F.col("text")).alias("m")).select("doc_id", "text", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(failed, False).otherwise(quality.verdict(rules, order).isNull())
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat a passage of an earlier one, and a digest of the rest."""
    found = substrings.remove_repeats(_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back: payload size and digest, and what repeats another."""
    pages = _table(spark, folder, "pages")
    root = fresh_location(spark, "warc")
    written = stored(warc.write_pages(pages, root if "://" in root or root.startswith("file:") else os.path.abspath(root)), "warc")
    records = warc.intact(warc.read_archives(spread(written)))
    return records.select(
        F.expr("try_cast(regexp_extract(record_id, '<urn:page:(.*)>', 1) AS BIGINT)").alias("page_id"),
        "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.expr("try_cast(regexp_extract(refers_to, '<urn:page:(.*)>', 1) AS BIGINT)").alias("refers_to"),
    )


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every embedding, its error and that of its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"), ["vec_id", "label"])
    code = F.array_join(F.transform("codes", lambda number: F.lpad(F.lower(F.hex(number)), 2, "0")), "")
    coded = stored(coded.select("row.vec_id", "row.label", code.alias("code"), "error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms most typical of each source."""
    return divergence.audit(_table(spark, folder, "documents"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is in plain form, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal.find(docs, personal.train(docs), ["doc_id"])
    count = lambda kind: F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    every = F.flatten(F.transform(F.array(*map(F.lit, personal.KINDS)), lambda kind: F.array_sort(F.filter(F.concat("plain", "rewritten"), lambda s: s.kind == kind))))
    return found.select("row.doc_id", *map(count, personal.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed(every).alias("spans"))

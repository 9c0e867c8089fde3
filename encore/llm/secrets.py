"""Secret scans with an incremental ledger of scanned contents.

A version of a file or document is known by the SHA-256 of its text. The ledger holds
what each rule set found in each content, so a scan reads only pairs of content and rule
set that it has not seen, however many paths and versions share the content. Findings
are then joined back to every path that has the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import unused_name
from encore.sources.tables import path_exists

LEDGER_SCHEMA = "blob binary, rules string, spans array<struct<start: bigint, rank: int, kind: string, stop: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Texts that hold none of ``needles`` (in lower case) cannot match and are not searched.
    """

    kind: str
    pattern: str
    group: int
    least: int
    needles: tuple[str, ...] = ()


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8,
         ("password", "passwd", "secret", "token", "api_key", "apikey")),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16, ("akia",)),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)


def blob_id(text: Column) -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _may_match(rule: Rule, text: Column) -> Column:
    if not rule.needles:
        return text.rlike(rule.pattern)
    low = F.lower(text)
    found = F.contains(low, F.lit(rule.needles[0]))
    for needle in rule.needles[1:]:
        found = found | F.contains(low, F.lit(needle))
    return found


def scan(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, rules_version: str = "1", text: str = "text") -> DataFrame:
    """New ledger rows for the contents of ``versions`` that ``ledger`` lacks under ``rules_version``.

    A row is (blob, rules, spans); spans are in code points, end exclusive, in order of
    their start and then of the rules, and empty where nothing was found. Repeated and
    unchanged contents are scanned once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    maybe = F.lit(False)
    for rule in rules:
        maybe = maybe | _may_match(rule, body)
    seen = ledger.where(F.col("rules") == rules_version).select("blob")
    # Only texts that can hold a secret travel; of the others the address is enough.
    unseen = (
        versions.select(blob_id(F.col(text)).alias("blob"), F.when(maybe, body).alias("body"))
        .groupBy("blob").agg(F.first("body").alias("body"))
        .join(seen, "blob", "left_anti")
    )

    searched = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.least).alias("least"),
            F.transform(F.split("body", rule.pattern), F.length).alias("gaps"),
            F.transform(F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(0)), F.length).alias("lengths"),
            F.transform(F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("values"),
        )
        for rank, rule in enumerate(rules)
    ]
    in_text = Window.partitionBy("blob", "rank").orderBy("at")
    spans = (
        unseen.where("body is not null")
        .select("blob", F.explode(F.array(*searched)).alias("r"))
        .where(F.size("r.lengths") > 0)
        .select("blob", "r.rank", "r.kind", "r.least", F.posexplode(F.arrays_zip("r.gaps", "r.lengths", "r.values")).alias("at", "m"))
        .where("m.lengths is not null")
        .withColumn("stop", F.sum(F.col("m.gaps") + F.col("m.lengths")).over(in_text))
        .where("m.values >= least")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("stop") - F.col("m.lengths")).alias("start"), "rank", "kind", "stop"))).alias("spans"))
    )
    return unseen.select("blob").join(spans, "blob", "left").select(
        "blob", F.lit(rules_version).alias("rules"), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )


def extend_ledger(versions: DataFrame, path: str, **options) -> DataFrame:
    """Scan what the ledger stored at ``path`` lacks, add it there, and return the whole ledger.

    The first scan creates the ledger. One that was stopped half-way is completed by the next,
    which scans only what has not been stored.
    """
    spark = versions.sparkSession
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    if path_exists(spark, path):
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    scan(versions, ledger, **options).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def findings(versions: DataFrame, ledger: DataFrame, keep: list[str], rules_version: str = "1", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every version and the ``spans`` that the ledger has for its content.

    If a column in ``keep`` is named ``spans`` already, the result's name gets underscores.
    """
    found = ledger.where((F.col("rules") == rules_version) & (F.size("spans") > 0)).select("blob", "spans")
    joined = versions.select(F.struct(*keep).alias("row"), blob_id(F.col(text)).alias("blob")).join(found, "blob", "left")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    return joined.select("row.*", spans.alias(unused_name(versions.select(*keep), "spans")))


def redact(versions: DataFrame, ledger: DataFrame, rules_version: str = "1", text: str = "text", mark: str = "[removed]") -> DataFrame:
    """The versions with ``mark`` in place of every secret that the ledger has for their content.

    All columns stay; secrets that overlap or touch get one mark. Texts without a secret,
    NULL ones included, are unchanged.
    """
    found = ledger.where((F.col("rules") == rules_version) & (F.size("spans") > 0)).select("blob", "spans")

    def cut(so_far: Column, span: Column) -> Column:
        between = F.substring(F.col("row")[text], so_far.stop + 1, F.greatest(span.start - so_far.stop, F.lit(0)))
        more = F.when((span.start > so_far.stop) | (so_far.stop == 0), F.concat(between, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(so_far.stop, span.stop).cast("int").alias("stop"), F.concat(so_far.text, more).alias("text"))

    spans = F.transform("spans", lambda s: F.struct(s.start.cast("int").alias("start"), s.stop.cast("int").alias("stop")))
    clean = F.aggregate(
        spans, F.struct(F.lit(0).alias("stop"), F.lit("").alias("text")), cut,
        lambda a: F.concat(a.text, F.substring(F.col("row")[text], a.stop + 1, F.length(F.col("row")[text]))),
    )
    joined = versions.select(F.struct("*").alias("row"), blob_id(F.col(text)).alias("blob")).join(found, "blob", "left")
    redacted = F.when(F.col("spans").isNull(), F.col("row")[text]).otherwise(clean)
    return joined.select(*(redacted.alias(c) if c == text else F.col("row")[c].alias(c) for c in versions.columns))

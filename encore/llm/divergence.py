"""How far the sources of a language differ in their words.

Copies of a text are common, so each distinct text of a language is read once: it is grouped
with the number of its copies in every source, and its terms then count that many times.
Terms found in enough documents of a language are kept, and every source gets a smoothed,
whole-number frequency for each of them. Sources are compared only over the terms that they
have; what all the absent terms add follows from their number, as they share one frequency.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stored

#: Bytes of terms: letters (A-Z becomes a-z) and all beyond ASCII. All others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HELD_TERMS = 300_000  # counted terms that a task holds before it passes them on
UNIT = 1_000_000_000  # frequencies are parts of this


def copies(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language with its copies by source: (lang, text, sources<source, n>)."""
    keyed = docs.select("lang", "source", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    counted = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    by_text = counted.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(by_text, ["lang", "digest"]).select("lang", "text", "sources")


def _count(batches):
    """Occurrences and documents of every term, by language and source, in bounded portions."""
    found, documents = defaultdict(Counter), defaultdict(Counter)

    def portion():
        columns = [[], [], [], [], []]
        for (lang, source), terms in found.items():
            in_documents = documents[lang, source]
            for column, values in zip(columns, ([lang] * len(terms), [source] * len(terms), terms, terms.values(), map(in_documents.__getitem__, terms))):
                column.extend(values)
        found.clear(), documents.clear()
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, text, sources in zip(*batch.columns):
            terms = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
            distinct = Counter(terms)
            for source in sources.as_py():
                key, n = (lang.as_py(), source["source"]), source["n"]
                if n == 1:
                    found[key].update(terms)
                    documents[key].update(distinct.keys())
                else:
                    found[key].update({term: n * times for term, times in distinct.items()})
                    documents[key].update(dict.fromkeys(distinct, n))
            if sum(map(len, found.values())) > HELD_TERMS:
                yield portion()
    yield portion()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): how often a term occurs in a source, and in how many documents."""
    counted = copies(docs).mapInArrow(_count, "lang string, source string, term binary, n long, documents long")
    summed = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return summed.withColumn("term", F.decode("term", "UTF-8"))


def _frequency(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * terms)), in decimals that hold counts of any corpus."""
    wide = lambda number: number.cast("decimal(19,0)")
    share = F.lit(UNIT).cast("decimal(10,0)") * wide(n + 2)
    return 1 + F.floor((share - share % wide(total + 2 * terms)) / wide(total + 2 * terms)).cast("long")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Returns (lang, source, part, item, value, rank). In part ``pair`` the item is each other
    source of the language and the value their distance. In part ``term`` the items are the
    ``top`` terms that the source uses more than its language does. The largest value has
    rank 1; equal ones are in the order of the items.

    A NULL text, language or source counts as empty. Sources without a kept term still have
    distances; in a language without kept terms these are 0. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(docs), "terms")
    per_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = stored(per_term.where(F.col("documents") >= least_documents), "terms")
    used = counts.select("lang", "term", "source", "n").join(kept.select("lang", "term", "lang_n"), ["lang", "term"])

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    own = used.groupBy("lang", "source").agg(F.count("*").alias("own_terms"), F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    # A language without terms needs no frequency; 1 avoids a division by zero.
    absent = _frequency(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))
    groups = stored(groups.withColumn("p0", absent), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _frequency(F.col("n"), F.col("total"), F.col("terms")))
    shares = stored(shares.withColumn("q", _frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).select("lang", "term", "source", "p", "p0", "q"), "terms")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    return _pairs(groups, shares).withColumn("rank", F.row_number().over(by_value)).unionByName(typical)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of each two sources of a language over all its kept terms."""
    # Terms that both have: their distance, less what the sums below count for them.
    together = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "p0"))).alias("all"))
    together = together.select("lang", "all", F.posexplode("all").alias("at", "a"))
    together = together.select("lang", "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    both = _distance(F.col("a.p"), F.col("b.p")) - _distance(F.col("a.p"), F.col("b.p0")) - _distance(F.col("a.p0"), F.col("b.p")) + _distance(F.col("a.p0"), F.col("b.p0"))
    shared = together.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(F.sum(both).alias("part"))
    shared = shared.union(shared.select("lang", "item", "source", "part"))

    # All terms of one against the other's frequency of absent terms; many have the same.
    others = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("item_p0"), F.col("own_terms").alias("item_terms"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = alike.join(others, "lang").where("source != item")
    alone = alone.groupBy("lang", "source", "item").agg(F.sum(F.col("times") * _distance(F.col("p"), F.col("item_p0"))).alias("part"))
    alone = alone.union(alone.select("lang", "item", "source", "part"))

    rest = (F.col("terms") - F.col("own_terms") - F.col("item_terms")) * _distance(F.col("p0"), F.col("item_p0"))
    absent = groups.join(others, "lang").where("source != item").select("lang", "source", "item", rest.alias("part"))
    summed = shared.union(alone).union(absent).groupBy("lang", "source", "item").agg(F.sum("part").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

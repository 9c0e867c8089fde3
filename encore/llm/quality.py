"""Quality rules for texts as a short-circuit cascade.

Each rule rejects texts and costs time. A text that one rule rejects need not meet the
others, so the cheapest way through all rules puts first what rejects most per second.
Cost and rejections are measured on a sample; the verdict is the same in any order.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import bounded_sample, covered, let, stored, words


def symbols(text: Column) -> Column:
    """Characters that are markup or filler rather than prose."""
    return F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(found: Column) -> Column:
    """Words of a text inside a run of three words that occurs more than once in it."""

    def repeats(runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours.
        at = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("start"))))
        same = lambda at, i, j: F.coalesce(F.get(at, i).run == F.get(at, j).run, F.lit(False))
        twice = let(at, lambda at: F.filter(at, lambda _, i: same(at, i, i + 1) | same(at, i, i - 1)))
        return covered(F.transform(twice, lambda x: F.struct(x.start.alias("start"), F.lit(3).alias("length"))))

    starts = F.when(F.size(found) > 2, F.sequence(F.lit(1), F.size(found) - 2)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, 3)))
    return let(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(repeats(runs)))


def measures(text: Column) -> Column:
    """A struct of what texts are judged by; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            symbols(text).cast("long").alias("n_symbols"),
            duplicate_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(found).cast("long").alias("n_repeat_words"),
        ),
    )


#: Letters of scripts that put no spaces between words.
UNSPACED = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]+"


def default_rules(text: Column) -> dict[str, Column]:
    """Rules by name, each true for texts to reject."""
    text = F.coalesce(text, F.lit(""))
    n_words = F.size(F.split(text, "[\\x20\\x09-\\x0D]+"))
    return {
        "symbols": symbols(text) > 0.1 * n_words,
        "repeated lines": duplicate_lines(text) > 0.5 * F.size(F.split(text, "\n")),
        "long words": (F.length(text) > 20 * n_words) & (F.length(F.regexp_replace(text, UNSPACED, "")) > 20 * n_words),
        "few letters": F.length(F.regexp_replace(text, "[^\\p{L}\\p{M}]+", "")) < 0.6 * F.length(text),
    }


def cascade_order(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 2_000) -> list[str]:
    """The names of the rules, most rejections per second first, by a sample of the documents."""
    sample = stored(bounded_sample(docs, sample_rows), "quality")
    value = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.where(rejects).count()
        value[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-value[name], name))


def verdict(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in the order that rejects a text, or NULL; later rules are not evaluated."""
    chain = F.when(rules[order[0]], F.lit(order[0]))
    for name in order[1:]:
        chain = chain.when(rules[name], F.lit(name))
    return chain

"""Quality rules as a cascade: the cheapest way to find a rule that a text breaks.

A text is rejected if it breaks any rule, so the order of the rules never
changes the verdict, only the work. Each rule is tried on a sample for the share
of texts it rejects and the time it takes, and rules run in order of rejections
per second; a text broken by one rule is not measured for the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import words, written

SYMBOLS = "#*$%&|<>"

Rule = Callable[[Mapping[str, Column]], Column]

#: Whether a text's measures break a rule. Shares are per word or per line. Any rule may
#: come first and meet a text without words, so none divides.
RULES: dict[str, Rule] = {
    "few_words": lambda m: m["n_words"] < 50,
    "short_or_long_words": lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    "symbols": lambda m: m["n_symbols"] > 0.1 * m["n_words"],
    "repeated_lines": lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"],
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(all_words: Column) -> Column:
    """Words inside any window of three words that the text has twice or more."""

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))

    def repeated(s: Column) -> Column:
        found = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return _bound(_bound(F.sort_array(_bound(all_words, windows)), repeated), covered)


def text_measures(text: Column) -> dict[str, Column]:
    """What the rules look at, as expressions over a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words(text)),
    }


def rule_order(sample: DataFrame, rules: Mapping[str, Rule] = RULES) -> list[str]:
    """Rule names by rejections per second on ``sample``, a small written table with a ``text``."""
    measures = text_measures(F.col("text"))

    def timed(broken: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(broken, F.lit(False)).cast("int"))).first()[0]
        return time.perf_counter() - began, share or 0.0

    timed(F.lit(False))
    idle, _ = timed(F.lit(False))
    tried = {name: timed(rule(measures)) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -tried[name][1] / max(tried[name][0] - idle, 1e-3))


def first_broken_rule(
    docs: DataFrame, measures: Mapping[str, Column], rules: Mapping[str, Rule] = RULES, sample_rows: int = 1000
) -> Column:
    """The name of the first rule, in cascade order, that a row of ``docs`` breaks; null if it breaks none.

    The order comes from about ``sample_rows`` random rows of ``docs``, however
    many there are, and decides only how fast the rules run. ``measures`` are
    columns or expressions: given as expressions, each is evaluated only for
    texts that reach a rule that needs it.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    order = rule_order(written(docs.select("text").sample(share, seed=7), "quality-sample"), rules)
    return F.coalesce(*[F.when(rules[name](measures), F.lit(name)) for name in order])


def keep_good_documents(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, all columns kept.

    Null and empty texts have too few words and go. Repeated rows are judged
    alike.
    """
    return docs.where(first_broken_rule(docs, text_measures(docs["text"]), rules).isNull())


def quality_report(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Every document's ``doc_id``, its measures, and the first rule it breaks as ``broken_rule``."""
    measures = text_measures(F.col("text"))
    measured = docs.select("doc_id", *[m.alias(name) for name, m in measures.items()])
    return measured.withColumn("broken_rule", first_broken_rule(docs, {name: F.col(name) for name in measures}, rules))

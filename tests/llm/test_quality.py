"""Quality measures against plain Python, and the cascade's verdicts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from costlens.llm.quality import RULES, keep_good_documents, quality_report, rule_order, text_measures

GOOD = " ".join(f"word{n}" for n in range(80))
# Made-up texts: junk, repeats and odd white space.
TEXTS = [
    None, "", " \n\t ", "one", "one two", "a b c a b c", "a a a a", "a b c\na b c\n\n\na b c", "x\x0by\x0cz\r\nw", "# $ % & | < > *",
    "é 東京 😀", "a b c", GOOD, GOOD + "\n" + GOOD, "no " * 200, GOOD + " #$%" * 20, "\n".join(["same line here"] * 30 + [GOOD]),
    " ".join("x" * 40 + str(n) for n in range(60)), "same line\nsame line \n same line",
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    uses, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if uses[window] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
    }


def breaks_a_rule(m):
    n = m["n_words"]
    return (n < 50 or not 2 <= m["word_chars"] / n <= 15 or m["n_symbols"] > 0.1 * n
            or m["n_dup_lines"] > 0.5 * m["n_lines"] or 100 * m["n_repeat_words"] > 50 * n)


def test_measures_and_verdicts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in quality_report(docs).collect():
        expected = plain_measures(TEXTS[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected, row["doc_id"]
        assert (row["broken_rule"] is not None) == breaks_a_rule(expected), row["doc_id"]


def test_filter_keeps_whole_good_rows(spark):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)] + [(12, GOOD, None), (None, GOOD, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    expected = [r for r in rows if not breaks_a_rule(plain_measures(r[1]))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    assert keep_good_documents(docs.limit(0)).collect() == []


def test_rules_that_reject_come_before_those_that_do_not(spark):
    sample = spark.createDataFrame([("few words",)] * 20, "text string")
    order = rule_order(sample)
    assert sorted(order) == sorted(RULES)
    assert order.index("few_words") < order.index("symbols")


@pytest.mark.parametrize("name", RULES)
def test_each_rule_can_meet_a_text_without_words_first(spark, name):
    docs = spark.createDataFrame([(None,), ("",), (" \n",)], "text string")
    broken = docs.select(RULES[name](text_measures(F.col("text"))).alias("broken")).collect()
    assert [r["broken"] for r in broken] == [name == "few_words"] * 3

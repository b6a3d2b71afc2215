"""Search results against scoring every document for every item by itself."""

import math
import random
import re
from collections import Counter

from costlens.llm import search
from costlens.llm.search import score_all, shared_plan

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    held = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    full = [terms for _, terms in held if terms]
    count, words = len(full), sum(terms.total() for terms in full)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            score = 0
            for term in plain_terms(text):
                if tf := terms[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in t for t in full) + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * terms.total() * count // words)))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


def rows(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_same_as_scoring_one_by_one(spark, monkeypatch):
    rng = random.Random(5)
    words = ["the", "The", "of", "naïve", "ÉTÉ", "été", "x-ray", "r2d2", "co_op", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! \t"), (303, docs[5][1]), (304, docs[5][1]), (305, "rare " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "rare"), (33, "unheard"), (34, items[3][1] + " of the"), (35, items[3][1])]
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 15)
    monkeypatch.setattr(search, "DOCS_AT_ONCE", 7)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = search.search(frame, spark.createDataFrame(items, "item_id long, text string"), 8)
    assert rows(found) == sorted(plain_search(docs, items, 8), key=str)


def test_partial_scores_are_shared():
    queries = [{0: 1, 1: 1, 2: 1}, {0: 1, 1: 1, 3: 2}, {0: 1, 1: 1}, {}]
    plan = shared_plan(queries)
    assert [0, 1] in plan.sets and len(plan.steps) == 3
    parts = search.np.array([[1, 2], [10, 20], [100, 200], [1000, 2000]])
    assert score_all(plan, parts).tolist() == [[111, 222], [2011, 4022], [11, 22], [0, 0]]


def test_odd_tables(spark):
    items = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a"), (8, None), (9, "c"), (10, "c"), (11, "d")], "doc_id long, text string")
    found = [(r.item_id, r.rank, r.doc_id) for r in search.search(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(i, n, d) for i in (1, None) for n, d in ((1, 7), (2, 7), (3, None))], key=str)
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0

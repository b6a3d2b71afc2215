"""Ranked full-text search for many queries in one pass over the documents.

Queries of one collection repeat each other's words. Terms that the same queries
use form a shared term set, whose part of a document's score is added up once.
Each query is then a path of sets, most used first, in a tree in which queries
with the same beginning share their partial scores. So a document is scored by
walking the tree once, not query by query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.common import written

QUERIES_AT_ONCE = 1000
DOCS_AT_ONCE = 512
NO_ID = np.iinfo(np.int64).max
# ASCII letters in small, digits and all bytes of other characters stay; the rest parts terms.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text; only ASCII capitals are lowered."""
    return (text or b"").translate(FOLD).split()


class SharedPlan(NamedTuple):
    """How to add up the scores of many queries from the parts of their terms."""

    sets: list[list[int]]
    """Terms that the same queries use, equally often."""
    steps: list[tuple[int, int, int]]
    """Partial scores: an earlier step or -1, the set it adds, and how many times."""
    last: list[int]
    """Each query's last step, or -1 for one without terms."""


def shared_plan(queries: list[dict[int, int]]) -> SharedPlan:
    """The plan for queries given as times by term."""
    users = defaultdict(list)
    for query, times in enumerate(queries):
        for term, n in times.items():
            users[term].append((query, n))
    sets = defaultdict(list)
    for term, used in users.items():
        sets[tuple(used)].append(term)
    paths = [[] for _ in queries]
    for number, used in enumerate(ordered := sorted(sets, key=lambda u: (-len(u), u))):
        for query, n in used:
            paths[query].append((number, n))
    steps, last = {}, []
    for path in paths:
        at = -1
        for number, n in path:
            at = steps.setdefault((at, number, n), len(steps))
        last.append(at)
    return SharedPlan([sets[used] for used in ordered], list(steps), last)


def score_all(plan: SharedPlan, parts: np.ndarray) -> np.ndarray:
    """Scores by query and document, from each term's part of each document's score."""
    sums = [parts[terms].sum(axis=0) if len(terms) > 1 else parts[terms[0]] for terms in plan.sets]
    partial = np.zeros((len(plan.steps) + 1, parts.shape[1]), np.int64)  # the last row, found at -1, stays zero
    for step, (before, number, times) in enumerate(plan.steps):
        np.add(partial[before], sums[number] * times if times > 1 else sums[number], out=partial[step])
    return partial[plan.last]


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds each term of the vocabulary."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(list(held))
                times.append(list(held.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, times array<int>")


class Best:
    """The ``top`` highest-scoring documents of each query so far; equal scores go by ``doc_id``."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        for query, row in enumerate(scores):
            best, ids = self.found[query]
            new = np.flatnonzero(row >= (best[-1] if len(best) == self.top else 1))
            if len(new):
                best, ids = np.concatenate([best, row[new]]), np.concatenate([ids, doc_ids[new]])
                order = np.lexsort((ids, -best))[: self.top]
                self.found[query] = best[order], ids[order]

    def table(self) -> pa.RecordBatch:
        counts = [len(ids) for _, ids in self.found]
        best, ids = (np.concatenate([np.zeros(0, np.int64), *(pair[k] for pair in self.found)]) for k in (0, 1))
        columns = [np.repeat(np.arange(len(counts), dtype=np.int32), counts), pa.array(ids, mask=ids == NO_ID), best]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])


def _best_of_each_task(posted: DataFrame, plan: SharedPlan, weights: np.ndarray, docs: int, words: int, top: int) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(plan.last), top)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                ids, n, terms, times = batch.slice(at, DOCS_AT_ONCE).columns
                column = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * n.to_numpy() * docs // words
                parts = np.zeros((len(weights), len(ids)), np.int64)
                parts[term, column] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[column]))
                best.add(score_all(plan, parts), ids.fill_null(NO_ID).to_numpy())
        yield best.table()

    return posted.mapInArrow(score, "query int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    A term's part of a document's score saturates with its occurrences, sooner in
    short documents, and weighs more the fewer documents hold the term; all of it
    is whole numbers, so results do not depend on how documents are spread.
    Documents that share no weighty term with an item are absent, null and empty
    texts among them. Every row of ``docs`` counts, repeated ones too; a null
    ``doc_id`` comes last among equal scores. Items are the distinct rows of
    ``items`` and are worked off ``QUERIES_AT_ONCE`` or so at a time, so the
    driver and the tasks never hold more than that.
    """
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // QUERIES_AT_ONCE)
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    results = [_search_block(docs, items.where(number == block), top) for block in range(max(1, blocks))]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark, rows = docs.sparkSession, items.select("item_id", F.col("text").cast("binary")).collect()
    vocabulary: dict[bytes, int] = {}
    queries = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(r["text"])) for r in rows]
    posted = written(postings(docs, vocabulary), "postings")
    documents, words = posted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, held_by in posted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = held_by
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    best = _best_of_each_task(posted, shared_plan(queries), weights, documents, max(1, words), top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")

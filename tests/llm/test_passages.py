"""Removed passages against marking every repeated string one by one."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from costlens.llm import jobs, passages


def plain_removal(docs, span):
    first = {}
    texts = [(float("inf") if doc is None else doc, (text or "").encode()) for doc, text in docs]
    for doc, text in texts:
        for at in range(len(text) - span + 1):
            string = text[at : at + span]
            first[string] = min(first.get(string, doc), doc)
    results = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - span + 1):
            if first[text[at : at + span]] < doc:
                gone[at : at + span] = b"\x01" * span
        runs = sum(1 for run in bytes(gone).split(b"\x00") if run)
        results.append((bytes(c for c, g in zip(text, gone) if not g), runs))
    return results


def check(spark, docs, span):
    frame = spark.createDataFrame([(*d, n) for n, d in enumerate(docs)], "doc_id long, text string, kept long").repartition(4)
    found = passages.drop_repeated_passages(frame.withColumn("n", F.col("kept")), span).orderBy("n").collect()
    assert [(bytes(r.kept), len(r.removed_spans) // 2) for r in found] == plain_removal(docs, span)


def made_up_docs(rng, count):
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(200)]
    shared = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(8)]
    docs = []
    for doc_id in range(count):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(4)]
        parts.insert(rng.randint(0, 4), rng.choice(shared))
        if docs and rng.random() < 0.3:
            parts = [docs[rng.randrange(len(docs))][1]]
            if rng.random() < 0.7:
                at = rng.randrange(len(parts[0]) + 1)
                parts = [parts[0][:at], parts[0][at + 1 :]]
        docs.append((doc_id, rng.choice(["", " "]).join(parts)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("span", [50, 17])
def test_same_as_marking_one_by_one(spark, span):
    docs = made_up_docs(random.Random(span), 150)
    docs += [(900, "x" * 400), (901, "x" * 300 + "y"), (902, "ab" * 200), (903, "b" + "ab" * 90), (904, None), (905, ""), (906, "x" * span)]
    docs += [(None, docs[0][1]), (None, "only here, but twice. " * 9), (None, "only here, but twice. " * 9)]
    docs += [(907, "the same id, and a long passage in both of them: " * 2), (907, "! the same id, and a long passage in both of them: " * 2)]
    check(spark, docs, span)


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(passages, "PIECE", 64)
    monkeypatch.setattr(passages, "ROWS_AT_ONCE", 50)
    text = made_up_docs(random.Random(1), 9)[0][1] * 2
    pieces = [r for r in passages.runs_of_text(text.encode(), 50)]
    starts, counts = passages.unpacked(passages.np.concatenate([p[2] for p in pieces]))
    covered = [s + i for s, n in zip(starts.tolist(), counts.tolist()) for i in range(n)]
    assert covered == list(range(len(text.encode()) - 49)) and len(pieces) > 1


def test_without_broadcast_and_empty(spark, monkeypatch):
    monkeypatch.setattr(passages, "MOST_BROADCAST", 1)
    check(spark, made_up_docs(random.Random(2), 40), 50)
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_digests(spark, scratch):
    passage = "This passage of more than fifty bytes stands in two documents."
    rows = [(1, "First. " + passage), (2, passage + " Last."), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.passages_job(spark, scratch).collect()}
    assert [(found[i].n_bytes, found[i].n_removed, found[i].n_spans) for i in (1, 2, 3)] == [(69, 0, 0), (68, 62, 1), (0, 0, 0)]
    assert found[2].kept_sha256 == hashlib.sha256(b" Last.").hexdigest()


def test_phrases_shorter_than_the_span_are_not_compared_byte_by_byte(spark, monkeypatch):
    rng, compared, strings = random.Random(6), [], passages._repeated_strings
    phrase = "a phrase that many texts hold"  # over half the span, but under three quarters
    docs = [(n, phrase.join("".join(rng.choices("abcdefgh ", k=60)) for _ in range(3))) for n in range(60)]

    def counted(runs, span):
        compared.append(runs.count())
        return strings(runs, span)

    monkeypatch.setattr(passages, "_repeated_strings", counted)
    check(spark, docs, 50)
    assert compared == [0]

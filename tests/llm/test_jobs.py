"""The corpus jobs and the pipeline over small tables with odd rows, beside results worked out one document at a time.

All texts here are made up for the tests.
"""

import os
import random
import re
import tempfile
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from costlens.llm import jobs
from costlens.llm.common import temporary_tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = (
    "A farmer called Paul sells 12 boxes of apples at the market every morning and carries 3 more boxes home for the "
    "neighbours each night so how many boxes does the farmer need for a whole week of work at that same steady pace"
)


def _documents() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(900)]

    def prose(n: int) -> str:
        found = rng.choices(vocabulary, k=n)
        return "\n".join(" ".join(found[at : at + 12]) + "." for at in range(0, n, 12))

    rows = [(n, prose(rng.randint(70, 160)), "en", f"site{n % 4}" if n % 9 else None) for n in range(40)]
    rows += [(100, rows[3][1], "en", "site0"), (101, rows[3][1].upper(), "en", "site1")]  # copies of document 3
    rows += [(110, rows[7][1] + "\n" + ITEM + "\n" + prose(60), "en", "site2")]
    rows += [(120, None, None, None), (121, "", "en", "site0"), (122, " \n\t", "en", "tiny"), (123, "two words", "en", "tiny")]
    rows += [(124, "again and again " * 60, "en", "site3"), (125, "naïve 東京 😀 <s> </s>\r\n\r\n  x", "de", "site1")]
    return [(doc_id, text, lang, source, len(text or "")) for doc_id, text, lang, source in rows]


DOCS = _documents()


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def save(name, rows, ddl):
        spark.createDataFrame(rows, ddl).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    save("documents", DOCS, "doc_id long, text string, lang string, source string, n_chars long")
    save("benchmark", [(1, ITEM), (2, None)], "item_id long, text string")
    save("labels", [(d[0], 1, int(d[0] % 3 == 0)) for d in DOCS[:30]], "doc_id long, quality int, toxic int")
    return folder


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE))


def _by_doc(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(rows) == len(found)
    return found


def test_token_counts(spark, tables, library):
    got = _by_doc(jobs.token_counts_job(spark, tables))
    for doc_id, text, *_ in DOCS:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got.pop(doc_id) == {"doc_id": doc_id, "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 512}
    assert not got


def test_token_shards(spark, tables, library):
    got, start = _by_doc(jobs.token_shards_job(spark, tables)), 0
    for doc_id, text, *_ in sorted(DOCS, key=lambda d: d[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, jobs.END_ID], "<u4")
        assert got.pop(doc_id) == {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)
    assert not got


def _fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables):
    prints = {d[0]: _fingerprint(d[1]) for d in DOCS}
    smallest = {doc_id: doc_id for doc_id in prints}
    for _ in prints:  # as many steps as the longest chain of links could need
        for a in prints:
            smallest[a] = min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = _by_doc(jobs.near_duplicates_job(spark, tables))
    assert got == {d: {"doc_id": d, "fingerprint": f"{prints[d]:016x}", "component_id": smallest[d]} for d in prints}
    assert [smallest[d] for d in (100, 101, 121, 122)] == [3, 3, 120, 120]


def test_source_mix(spark, tables):
    sizes = {d[0]: len(WORD.findall(d[1] or "")) for d in DOCS}
    sources = Counter()
    for d in DOCS:
        sources[d[3]] += sizes[d[0]]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(order)}
    targets, left = {}, float(sum(sizes.values()))
    while len(targets) < len(order):
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in order if s not in targets and left * weights[s] / open_weight > 3 * sources[s]]
        if not full:
            targets |= {s: left * weights[s] / open_weight for s in order if s not in targets}
        for source in full:
            targets[source] = 3.0 * sources[source]
            left -= targets[source]
    got = _by_doc(jobs.source_mix_job(spark, tables))
    assert set(got) == set(sizes)
    for doc_id, _, _, source, _ in DOCS:
        row = got[doc_id]
        assert (row["size"], row["source_size"]) == (sizes[doc_id], sources[source])
        assert row["target"] == pytest.approx(targets[source])
        rate = targets[source] / sources[source]
        assert row["taken"] in {int(rate) * row["size"], (int(rate) + 1) * row["size"]} or row["taken"] == round(rate) * row["size"]
        assert row["taken"] <= 3 * row["size"]
    assert _by_doc(jobs.source_mix_job(spark, tables)) == got


def _measures(text: str | None) -> dict:
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    windows = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
    inside = {n + step for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for step in range(3)}
    worded = [line for line in lines if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(worded) - len(set(worded)), "n_repeat_words": len(inside),
    }


def test_quality(spark, tables):
    got = _by_doc(jobs.quality_job(spark, tables))
    for doc_id, text, *_ in DOCS:
        row, expected = got.pop(doc_id), _measures(text)
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"])
        assert row["kept"] == (doc_id < 120)
    assert not got


def test_toxicity_holds_out_by_id(spark, tables):
    got = _by_doc(jobs.toxicity_job(spark, tables))
    assert set(got) == {d[0] for d in DOCS}
    for doc_id, row in got.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)


def test_resharding(spark, tables):
    got = _by_doc(jobs.resharding_job(spark, tables))
    held, slots = Counter(), {}
    for doc_id, text, *_ in DOCS:
        row, raw = got[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        held[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert set(held) == set(range(8)) and len(got) == len(DOCS)
    assert max(held.values()) - min(held.values()) <= 2 * max(r["size"] for r in got.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_pipeline_stages_take_effect(spark, tables):
    docs = jobs.table(spark, tables, "documents")
    rows, kept = {}, {d[0] for d in DOCS}
    gone = {"quality_rules": {120, 121, 122, 123, 124, 125}, "near_duplicates": {100, 101}, "decontamination": {110}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        rows = {r["doc_id"]: tuple(r) for r in docs.collect()}
        kept -= gone[name]
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert rows == {d[0]: d for d in DOCS if d[0] in kept}


def test_pipeline_encodes_what_it_mixed(spark, tables, library):
    texts = {d[0]: d[1] for d in DOCS if d[0] < 100}
    start = 0
    for row in sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r["start"]):
        assert row["start"] == start
        assert row["n_tokens"] == len(library.encode(texts[row["doc_id"]], add_special_tokens=False).ids) + 1
        start += row["n_tokens"]
    assert start > 0


def test_intermediate_tables_are_removed_once_the_result_is_written(spark, tables):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = Path(base.removeprefix("file:"))
    before, folder = set(os.listdir(base)), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with temporary_tables(spark):
        jobs.near_duplicates_job(spark, tables).write.parquet(f"{folder}/groups")
        (made,) = set(os.listdir(base)) - before
        assert len(os.listdir(base / made)) > 3
    assert set(os.listdir(base)) == before
    assert spark.read.parquet(f"{folder}/groups").count() == len(DOCS)

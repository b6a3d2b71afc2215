"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from costlens.llm.common import written
from costlens.llm.simhash import close_fingerprints, drop_near_duplicates, near_duplicates, text_fingerprint


def plain_fingerprint(text, size=4):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = text.translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [words[i : i + size] for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def groups_of(points, distance):
    """Smallest member of each point's group, comparing all pairs."""
    group = {p: p for p in points}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    ordered = sorted(points)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {p: root(p) for p in points}


@pytest.mark.parametrize(
    "text", [None, "", " \n ", "One", "a b c", "A b C d", "a a a a a a", "É x \x0b y\x1cz w q", "tok " * 70_000 + "end"]
)
def test_fingerprint_matches_its_definition(text):
    got = text_fingerprint(None if text is None else text.encode(), 4)
    assert got & (1 << 64) - 1 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 4])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    points = {0, *centres}
    for centre in centres[:20]:
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                centre ^= (1 << bit) if rng.random() < 0.6 else 0
            points.add(centre)
    cloud = rng.getrandbits(64)
    points |= {cloud ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 5))) for _ in range(300)}
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), distance).collect()
    assert all(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in links)
    group = {p: p for p in signed}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        group[y] = x
    assert {p: root(p) for p in signed} == groups_of(signed, distance)


def test_keys_of_many_fingerprints_are_not_sent_to_every_worker(spark):
    rng = random.Random(5)
    points = [rng.getrandbits(63) for _ in range(20_000)]
    table = written(spark.createDataFrame([(p,) for p in [*points, points[0] ^ 7]], "fp long"), "points")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8MB")
    try:
        links = close_fingerprints(table, 4).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {frozenset(pair) for pair in links} == {frozenset([points[0], points[0] ^ 7])}


def test_groups_of_odd_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base, "x"), (3, base, "y"), (9, base.replace("word7 ", "other "), None), (2, None, "x"), (4, "", "x"), (1, "alone here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 4, 4).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 2: 2, 4: 2, 1: 1}
    kept = drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]


def test_one_row_stays_where_ids_are_missing_or_repeated(spark):
    rows = [(None, "one two three four five"), (None, "one two three four five"), (7, "six seven eight nine ten"), (7, "six seven eight nine ten"),
            (None, "six seven eight nine ten")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in drop_near_duplicates(docs, 4, 4).collect()) == [0, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs, 4, 4).collect() == []
    assert drop_near_duplicates(docs, 4, 4).collect() == []

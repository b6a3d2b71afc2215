"""Near-duplicate documents by SimHash fingerprint.

Documents whose 64-bit fingerprints differ in at most k bits are linked, and
linked documents form groups. Pairs are found without comparing all of them. A
fingerprint is cut into k + 1 segments laid in a ring. If two fingerprints
differ in at most k bits, then from some segment on, going round the ring, the
differences added up over the first n segments stay within n * k / (k + 1), for
every n. So that first segment is equal and the second differs in one bit at
most. These two are a join key, with each one-bit change of the second tried on
one side; the budgets for longer chains prune what the key brings together,
before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import ROW_KEY, broadcast_if_small, join_hint, with_row_key, written
from costlens.llm.components import connected_components

SHINGLES_AT_ONCE = 1 << 16
MOST_BROADCAST = 200_000


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    ASCII capitals are lowered and words parted by ASCII white space. A bit is
    set if it is set in over half the shingles' XXH64 hashes, repeats included.
    A text with fewer words than a shingle is one shingle; without words it
    gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        some = ends[at : at + SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:], some)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` of each text."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def ring_segments(max_distance: int) -> list[int]:
    """Bit masks of max_distance + 1 segments that share out 64 bits evenly."""
    cuts = [round(64 * i / (max_distance + 1)) for i in range(max_distance + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chains(max_distance: int) -> list[list[int]]:
    """For each segment, the masks of the chains of 1, 2, ... segments that start there."""
    ring = ring_segments(max_distance)
    return [[sum((ring * 2)[s : s + n]) for n in range(1, len(ring) + 1)] for s in range(len(ring))]


def _within_budgets(a: str, b: str, max_distance: int) -> Column:
    """Whether two fingerprints keep to the budget of every chain from segment ``start``, all 64 bits last."""
    chains = _chains(max_distance)
    fits = F.lit(True)
    for n in range(1, max_distance + 2):
        masks = F.array(*[F.lit(_signed(c[n - 1])) for c in chains])
        differ = F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(masks[F.col("start")]))
        fits = fits & (differ <= n * max_distance // (max_distance + 1))
    return fits


def close_fingerprints(points: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_distance`` bits apart.

    ``points`` has one column, ``fp``, of distinct values. Every such pair is
    connected by the links, directly or through others, and every link is such
    a pair. In a dense cloud of fingerprints the pairs grow with the square of
    its size, so not all are listed: each fingerprint first meets one
    representative of each key, and then only members of keys that belong to
    another component by then.
    """
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be from 1 to 15 bits")
    fp, kept, tried = F.col("fp"), [], []
    for start, chain in enumerate(_chains(max_distance)):
        second = chain[1] & ~chain[0]
        own = fp.bitwiseAND(F.lit(_signed(chain[1])))
        flips = [_signed(1 << bit) for bit in range(64) if second >> bit & 1]
        kept.append(F.struct(F.lit(start).alias("start"), own.alias("part")))
        tried += [F.struct(F.lit(start).alias("start"), own.bitwiseXOR(F.lit(f)).alias("part")) for f in [0, *flips]]
    members = points.select("fp", F.inline(F.array(*kept)))
    keys = members.groupBy("start", "part").agg(F.min("fp").alias("first"), F.count("*").alias("n"))
    met = points.select("fp", F.inline(F.array(*tried))).join(keys.hint("merge"), ["start", "part"])
    met = met.withColumn("linked", (F.col("fp") != F.col("first")) & _within_budgets("fp", "first", max_distance))
    met = written(met.where("linked or n > 1"), "met")
    links = met.where("linked").select("fp", F.col("first").alias("other"))

    component = connected_components(links).withColumnRenamed("node", "fp")
    crowded = met.where("n > 1").select("start", "part", "fp")
    crowded = crowded.join(broadcast_if_small(component, MOST_BROADCAST), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    inside = written(crowded, "crowded")
    own_keys = F.array(*[F.lit(_signed(c[1])) for c in _chains(max_distance)])[F.col("start")]
    inner = inside.where(F.col("fp").bitwiseAND(own_keys) == F.col("part")).withColumnsRenamed({"fp": "other", "component": "theirs"})
    foreign = inner.select("start", "part", "theirs").distinct()
    how = join_hint(inner, MOST_BROADCAST)
    across = inside.join(foreign.hint(how), ["start", "part"]).where("component > theirs").join(inner.hint(how), ["start", "part", "theirs"])
    across = across.where(_within_budgets("fp", "other", max_distance))
    return links.unionByName(across.select("fp", "other"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Each document's fingerprint and the group it belongs to.

    Returns ``doc_id``, ``fp`` (signed 64-bit) and ``component_id``, the smallest
    ``doc_id`` reachable over links, one row for each row of ``docs``. Documents
    without words share fingerprint 0 and are linked like any others. A null
    ``doc_id`` takes part and names a group only if it has no other.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    points = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "points")
    component = connected_components(close_fingerprints(points.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    component = broadcast_if_small(component, MOST_BROADCAST)
    grouped = written(points.join(component, "fp", "left").withColumn("component", F.coalesce("component", "fp")), "grouped")
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    All columns are kept. Of rows that share that ``doc_id`` one stays, and a row
    without a ``doc_id`` stays only if its group has no other.
    """
    rows = with_row_key(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    groups = near_duplicates(rows.select(key.alias("doc_id"), "text"), shingle_words, max_distance)
    extra = groups.where("doc_id != component_id").select(f"doc_id.{ROW_KEY}")
    return rows.join(extra, ROW_KEY, "left_anti").select(*docs.columns)

"""Removing passages that already stand in an earlier document.

A byte goes if some string of ``span`` bytes around it also starts in a document
with a smaller id. Equal strings are found as in building a suffix array by prefix
doubling: strings get names, two names side by side name a string of twice the
length, and positions whose name is unique drop out before the next doubling.

Up to half the span the names grow inside each text. Then the corpus is compared,
first at few positions: among the half-span names in a string of ``span`` bytes the
smallest is its anchor, so equal strings have equal anchors, and neighbouring
strings mostly share one. Where no other document has the anchor, nothing can
recur. A run of strings with one anchor that recurs as a whole is settled too. The
rest, at the edges of repeated passages and at common phrases, is compared again by
names of three quarters of the span, which few phrases share. Only where that leaves a
doubt does Spark sort the pairs of names that make up ``span`` bytes, position by
position, where equal anchors have already brought them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.common import broadcast_if_small, written

PIECE_BITS = 20
PIECE = 1 << PIECE_BITS  # string starts worked on at once
ROWS_AT_ONCE = 1 << 18
LONGEST_RUN = 256  # string starts in a run that carries its bytes
MOST_BROADCAST = 3_000_000
NO_ID = np.iinfo(np.int64).max
ODD = np.uint64(0x9E3779B97F4A7C15)
TEXT_KEY = ["doc", "text_hash"]


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their two parts."""
    x = (left * ODD) ^ (right * np.uint64(0xC2B2AE3D27D4EB4F) + (right >> np.uint64(31)))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def names(text: bytes, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes (8 or more) from each position, grown by doubling."""
    named, have = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)) * ODD, 8
    while have < length:
        step = min(have, length - have)
        named = joined_names(named[:-step], named[step:])
        have += step
    return named


def _pieces(text: bytes, span: int) -> Iterator[tuple[int, bytes]]:
    """Parts of ``text``, with their offsets, that hold each string of ``span`` bytes once."""
    for at in range(0, len(text) - span + 1, PIECE):
        yield at, text[at : at + PIECE + span - 1]


def anchors_of(named: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` names from each position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        named = np.minimum(named[:-step], named[step:])
        have += step
    return named


def runs_of_text(text: bytes, span: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings with the same anchor: anchor, a hash of all the run's bytes, and place."""
    powers = np.cumprod(np.full(min(PIECE, len(text)) + span, ODD))
    back = np.cumprod(np.full(len(powers), np.uint64(pow(int(ODD), -1, 1 << 64))))
    for at, piece in _pieces(text, span):
        named = names(piece, span // 2)
        width = span - span // 2 + 1
        anchors = anchors_of(named, width)
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        ends = np.append(starts[1:], len(anchors))
        sums = np.append(np.uint64(0), np.cumsum(named * powers[: len(named)]))
        content = (sums[ends + width - 1] - sums[starts]) * back[starts]
        yield anchors[starts], content, packed(starts + at, ends - starts)


def close_runs_of_text(text: bytes, places: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Runs of the strings that start in ``places``, with longer names for anchors: anchor, the run's bytes, and place."""
    firsts, counts = unpacked(places)
    length = 3 * span // 4
    for at, piece in _pieces(text, span):
        here = slice(*np.searchsorted(firsts, [at, at + PIECE]))
        if here.start == here.stop:
            continue
        anchors = anchors_of(names(piece, length), span - length + 1)
        edges = np.zeros(len(anchors) + 1, np.int8)  # neighbouring places are read as one
        edges[firsts[here] - at] += 1
        edges[firsts[here] + counts[here] - at] -= 1
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (edges[1:-1] != 0))
        new[::LONGEST_RUN] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(anchors))
        wanted = np.cumsum(edges, dtype=np.int8)[starts] > 0
        starts, ends = starts[wanted], ends[wanted]
        content = [piece[a:b] for a, b in zip(starts.tolist(), (ends + span - 1).tolist())]
        yield anchors[starts], content, packed(starts + at, ends - starts)


def packed(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A run of string starts as one number that sorts by position."""
    return start << PIECE_BITS + 1 | count


def unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> PIECE_BITS + 1, places & (2 << PIECE_BITS) - 1


def removed_spans(places: np.ndarray, span: int) -> np.ndarray:
    """Starts and ends, in turn, of the maximal runs of bytes that strings in ``places`` cover."""
    starts, counts = unpacked(np.sort(places))
    ends = np.maximum.accumulate(starts + counts + span - 1)
    new = np.append(True, starts[1:] > ends[:-1])
    return np.column_stack([starts[new], np.append(ends[:-1][new[1:]], ends[-1])]).ravel()


def _per_text(rows: DataFrame, work, columns: str) -> DataFrame:
    """``work`` on each row's text (and places), its arrays as rows beside the text's key."""
    names_out = [c.split()[0] for c in columns.split(", ")]

    def table(parts: list) -> pa.RecordBatch:
        keys, arrays = zip(*parts)
        repeats = [len(a[0]) for a in arrays]
        columns = [np.repeat(np.array(k, np.int64), repeats) for k in zip(*keys)]
        columns += [np.concatenate(c).view(np.int64) if isinstance(c[0], np.ndarray) else [*chain(*c)] for c in zip(*arrays)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*TEXT_KEY, *names_out])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            keys = zip(*(c.to_pylist() for c in batch.columns[: len(TEXT_KEY)]))
            for key, text, *places in zip(keys, *batch.columns[len(TEXT_KEY) :]):
                for arrays in work(text.as_py(), *(p.values.to_numpy() for p in places)):
                    parts.append((key, arrays))
                    held += len(arrays[0])
                    if held >= ROWS_AT_ONCE:
                        yield table(parts)
                        parts, held = [], 0
        if parts:
            yield table(parts)

    return rows.mapInArrow(run, f"doc long, text_hash long, {columns}")


def _text_key() -> dict[str, Column]:
    """What tells a text from others: its id, a missing one last, and a hash, for rows that share an id."""
    return {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text_hash": F.xxhash64("text")}


def _by_text(places: DataFrame) -> DataFrame:
    return places.groupBy(*TEXT_KEY).agg(F.sort_array(F.collect_list("place")).alias("places"))


def _compared(runs: DataFrame) -> DataFrame:
    """The runs whose anchor several documents have, ``repeated`` if an earlier one has the whole run.

    Others stay only if runs with their anchor differ, so that single strings may recur.
    """
    anchor, run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    runs = runs.withColumns({
        "shared": F.min("doc").over(anchor) < F.max("doc").over(anchor),
        "varied": F.min("content").over(anchor) < F.max("content").over(anchor),
    }).where("shared")
    return runs.withColumn("repeated", F.col("doc") > F.min("doc").over(run)).where("repeated or varied")


def _repeated_strings(runs: DataFrame, span: int) -> DataFrame:
    """Places of the strings in ``runs``, which carry their bytes, that an earlier document has."""
    start, count = F.shiftright("place", PIECE_BITS + 1), F.col("place").bitwiseAND((2 << PIECE_BITS) - 1)
    steps = F.when(F.col("repeated"), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), count - 1))
    strings = runs.withColumns({"start": start, "step": F.explode(steps)})

    def name(offset: int, length: int) -> Column:
        return F.when(~F.col("repeated"), F.xxhash64(F.substring("bytes", F.col("step").cast("int") + offset + 1, F.lit(length))))

    half = span // 2
    strings = strings.select(
        *TEXT_KEY, "anchor", "repeated", name(0, half).alias("left"), name(half, span - half).alias("right"),
        F.when(F.col("repeated"), F.col("place")).otherwise(F.shiftleft(F.col("start") + F.col("step"), PIECE_BITS + 1) + 1).alias("place"),
    )
    first = F.min("doc").over(Window.partitionBy("anchor", "left", "right"))
    return strings.withColumn("later", F.col("repeated") | (F.col("doc") > first)).where("later").select(*TEXT_KEY, "place")


def repeated_spans(docs: DataFrame, span: int) -> DataFrame:
    """The bytes to remove from each text that has any: its key and ``spans``, starts and ends in turn."""
    texts = docs.select("doc_id", "text").withColumns(_text_key()).where(F.octet_length("text") >= span)
    texts = texts.withColumn("text_check", F.xxhash64(F.lit(1), "text"))
    copied = texts.groupBy("text_hash", "text_check").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    copied = written(copied.where("n > 1").drop("n"), "copied-texts")
    marked = texts.join(broadcast_if_small(copied, MOST_BROADCAST), ["text_hash", "text_check"], "left")
    marked = marked.select(*TEXT_KEY, F.col("text").cast("binary").alias("text"), F.coalesce(F.col("doc") > F.col("first"), F.lit(False)).alias("copy"))
    copies, own = marked.where("copy"), marked.where("not copy").drop("copy")

    runs = _compared(_per_text(own, lambda text: runs_of_text(text, span), "anchor long, content long, place long"))
    runs = written(runs.select(*TEXT_KEY, "place", "repeated"), "repeated-runs")

    edges = runs.where("not repeated")
    small = edges.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    places = written(_by_text(edges), "edge-runs")
    close = own.join(F.broadcast(places) if small else places, TEXT_KEY).select(*TEXT_KEY, "text", "places")
    close = _per_text(close, lambda text, places: close_runs_of_text(text, places, span), "anchor long, bytes binary, place long")
    strings = _repeated_strings(_compared(close.withColumn("content", F.xxhash64("bytes"))), span)

    found = _by_text(runs.where("repeated").select(*TEXT_KEY, "place").unionByName(strings))

    @F.pandas_udf("array<long>")
    def merged(places):
        return places.map(lambda p: removed_spans(p, span))

    whole = copies.select(*TEXT_KEY, F.array(F.lit(0), F.octet_length("text")).cast("array<long>").alias("spans"))
    return found.select(*TEXT_KEY, merged("places").alias("spans")).unionByName(whole.distinct())


def without(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``spans``."""

    @F.pandas_udf("binary")
    def cut(texts, all_spans):
        def keep(text, spans):
            if spans is None:
                return text
            bounds = [0, *spans.tolist(), len(text)]
            return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))

        return texts.combine(all_spans, keep)

    return cut(F.coalesce(text, F.lit("")).cast("binary"), spans)


def drop_repeated_passages(docs: DataFrame, span: int = 50) -> DataFrame:
    """``docs`` with ``kept``, each text's bytes without those that an earlier document has.

    A byte is removed if it lies in a string of ``span`` bytes (16 or more) that
    also starts in a document with a smaller ``doc_id``; strings never cross
    documents, and what is removed elsewhere does not matter. Also adds
    ``removed_spans``, the starts and ends of the removed runs in turn, empty for
    most. ``kept`` is binary, as a cut can part a character. A null text counts as
    empty. Documents that share an id leave each other alone, and one without an
    id comes after all others. Other columns are kept, those of the two new names
    replaced.
    """
    if span < 16:
        raise ValueError("span must be 16 bytes or more")
    spans = written(repeated_spans(docs, span), "repeated-spans")
    held = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    rows = docs.drop("kept", "removed_spans")
    key = F.struct(*_text_key().values())
    spans = spans.select(F.struct(*TEXT_KEY).alias("_text_key"), F.col("spans").alias("removed_spans"))
    joined = rows.withColumn("_text_key", key).join(F.broadcast(spans) if held <= MOST_BROADCAST else spans, "_text_key", "left")
    cleaned = joined.withColumn("kept", without(F.col("text"), F.col("removed_spans")))
    return cleaned.withColumn("removed_spans", F.coalesce("removed_spans", F.array().cast("array<long>"))).drop("_text_key")

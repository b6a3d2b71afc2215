"""How many tokens each text has, found by byte-pair merging without producing token ids."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.pieces import Remembered, split_words

# The pre-tokenizer pattern of byte-level BPE.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + n) for n, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts under a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("token counts need a byte-level BPE tokenizer without a prefix space")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.symbols = byte_symbols()
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.after_space = Remembered(lambda word: self._count_piece(" " + word))

    def count(self, text: str | None) -> int:
        start, words = split_words(text or "")
        return self._count_piece(start) + sum(map(self.after_space.__getitem__, words))

    def _count_piece(self, piece: str) -> int:
        plain, special = [piece], 0
        if self.added and self.added.search(piece):
            plain = self.added.split(piece)
            special = len(plain) - 1
        return special + sum(self.merged_length(m.group()) for part in plain for m in PRETOKEN.finditer(part))

    def merged_length(self, word: str) -> int:
        """Initial symbols minus merges, always merging the pair of lowest rank, leftmost first.

        Symbols form a linked list and their mergeable pairs a heap, so a run of
        n bytes without a break takes n log n steps. A pair on the heap is out
        of date when one of its symbols has since changed.
        """
        part: list[str | None] = list(word.encode("utf-8", "replace").decode("latin-1").translate(self.symbols))
        size = count = len(part)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks
        heap = [(r, i, p[0], p[1]) for i, p in enumerate(zip(part, part[1:])) if (r := ranks.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if part[i] != left or j >= size or part[j] != right:
                continue
            part[i], part[j] = left + right, None
            count -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((part[i], part[k]))) is not None:
                    heapq.heappush(heap, (rank, i, part[i], part[k]))
            if (h := before[i]) >= 0 and (rank := ranks.get((part[h], part[i]))) is not None:
                heapq.heappush(heap, (rank, h, part[h], part[i]))
        return count


@lru_cache(maxsize=1)
def counter_for(tokenizer_json: str) -> TokenCounter:
    """One counter per Python worker, so that words seen in earlier tasks stay known."""
    return TokenCounter(tokenizer_json)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens in each text, without begin or end tokens; a null text has none.

    Special tokens spelled out in a text count as one token each. The tokenizer
    file travels with the task, so executors need no copy of it.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(tokenizer_json)
        for texts in batches:
            yield texts.map(counter.count)

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and whether a text is over ``limit`` tokens.

    Every row and other column is kept; columns of those three names are
    replaced. A null text has no bytes and no tokens.
    """
    counted = docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_json))
    return counted.withColumns(
        {"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "over_limit": F.col("n_tokens") > limit}
    )

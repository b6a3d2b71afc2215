"""Token ids of a corpus written to searchable shard files, and read back.

The corpus is sorted by ``doc_id`` and cut into shards of some millions of ids.
A shard is one Parquet file with one row: a wavelet matrix of its ids (see
``wavelet``), and the ids and lengths of its documents. Files are written through
Spark, so any storage Spark reaches will do and a lost task is simply rerun.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm.pieces import Remembered, split_words
from costlens.llm.token_counts import PRETOKEN, byte_symbols
from costlens.llm.wavelet import WaveletMatrix

SHARD_DDL = "shard long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
SHARD_IDS = 1 << 22


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.symbols = self.tokenizer.model, byte_symbols()
        pre = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        self.by_piece = self.tokenizer.normalizer is None and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_space = Remembered(self._encode_after_space)
        self.pieces = Remembered(self._encode_piece)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_after_space(self, word: str) -> bytes:
        """The ids of a word and the space before it.

        Most words met for the first time are known words with other punctuation
        or line ends, so their parts are looked up one by one.
        """
        if not self.by_piece or any(a in word for a in self.added):
            return self.encode(" " + word)
        if word.isalpha():
            return self._encode_piece(" " + word)
        return b"".join(map(self.pieces.__getitem__, PRETOKEN.findall(" " + word)))

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of a text that merging never parts, straight from the merge model."""
        symbols = piece.encode("utf-8", "replace").decode("latin-1").translate(self.symbols)
        return np.array([t.id for t in self.model.tokenize(symbols)], "<u4").tobytes()

    def encode_text(self, text: str | None) -> bytes:
        start, words = split_words(text or "")
        return self.encode(start) + b"".join(map(self.after_space.__getitem__, words))


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, so that words seen in earlier tasks stay known."""
    return Encoder(tokenizer_json)


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, each followed by ``end_id``, into new shard files under ``path``.

    Shards are numbered in ``doc_id`` order, a null ``doc_id`` first and equal
    ones by text. A null text is an empty one. Only ``doc_id`` and ``text`` are
    read. An empty table gives no shard. A document is never split, so a shard
    exceeds ``shard_ids`` by at most one document.
    """
    width = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer_json), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 32
        doc_ids, texts, held = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            planes = [p.tobytes() for p in WaveletMatrix.build(ids, width).planes]
            row = (number, len(ids), doc_ids, [len(t) // 4 for t in texts], planes)
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            names = ["shard", "n_ids", "doc_ids", "lengths", "planes"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(encoder.encode_text(text) + end)
                held += len(texts[-1]) // 4
                if held >= shard_ids:
                    yield shard()
                    number, doc_ids, texts, held = number + 1, [], [], 0
        if doc_ids:
            yield shard()

    # Cut by id alone: Spark samples the keys it cuts by to the driver, where texts have no place.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_DDL).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard files under ``path``, one row a shard."""
    return spark.read.schema(SHARD_DDL).parquet(path)


def stored_documents(shards: DataFrame) -> DataFrame:
    """Where each document's ids stand among all ids, how many they are, and their checksum.

    Every shard is unpacked on its own. Documents' starts come from adding up the
    sizes of the shards before, one small row a shard.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, n_ids, doc_ids, lengths, planes = (batch.column(c)[row].as_py() for c in range(5))
                ids = WaveletMatrix(n_ids, planes).values().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [[shard] * len(doc_ids), doc_ids, starts, lengths, sums]
                names = ["shard", "doc_id", "start_in_shard", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    found = shards.mapInArrow(documents, "shard long, doc_id long, start_in_shard long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    return found.join(sizes, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )

"""Chat conversations as token ids with a loss mask.

A turn is assembled from tokens, not from text: role and content are encoded by
themselves and reserved ids, which no text can produce, are put around them. So
a message cannot end its own turn or open another one. Strings that look like
control marks are escaped as well, which keeps the readable form unambiguous.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import shared_folder
from costlens.llm.token_counts import byte_symbols
from costlens.llm.token_store import Encoder

# The template's marks; their ids follow the tokenizer's own.
START, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
MARKS = (START, BODY, END)
# Marks of common chat templates, which texts may also hold.
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

FIRSTS = sorted({c[0] for c in CONTROL})


def _inside_control(slash: str) -> re.Pattern:
    """Finds ``slash`` between the first character of a control string and the rest of it, escaped or not."""
    rests = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in FIRSTS}
    return re.compile("|".join(rf"(?<={re.escape(first)}){slash}(?=\\*(?:{rest}))" for first, rest in rests.items()))


_OPEN, _CLOSED = _inside_control(""), _inside_control(r"\\")

TURN_DDL = "conv_id long, turn long, ids array<int>, loss_from int, loss_to int"


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of each control string, escaped ones included."""
    return _OPEN.sub(r"\\", text) if any(first in text for first in FIRSTS) else text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CLOSED.sub("", text) if "\\" in text else text


class ChatCodec:
    """Turns to token ids and back."""

    def __init__(self, tokenizer_json: str):
        self.encoder = Encoder(tokenizer_json)
        self.encoder.tokenizer.encode_special_tokens = True
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.first_mark = max(vocabulary.values()) + 1
        spelled = [b""] * self.first_mark + [mark.encode() for mark in MARKS]
        for token, i in vocabulary.items():
            spelled[i] = token.encode() if token in self.encoder.added else bytes(map(byte_of.get, token))
        self.spelled = pa.array(spelled, pa.large_binary())
        self.marks = [np.array([self.first_mark + n], "<u4").tobytes() for n in range(len(MARKS))]

    def encode(self, role: str, text: str, learned: bool) -> tuple[np.ndarray, int, int]:
        """A turn's ids, and from where to where they count in the loss: its text and its end if ``learned``."""
        start, body, end = self.marks
        segments = [start, self.encoder.encode_text(escape(role)), body, self.encoder.encode_text(escape(text)), end]
        ends = np.cumsum([len(s) // 4 for s in segments])
        return np.frombuffer(b"".join(segments), "<i4"), *((int(ends[2]), int(ends[4])) if learned else (0, 0))

    def spell(self, ids: pa.Array) -> tuple[memoryview, np.ndarray]:
        """The bytes of all ``ids`` in a row, marks spelled out, and where each id's bytes start and the last one's end."""
        pieces = self.spelled.take(ids)
        _, offsets, data = pieces.buffers()
        return memoryview(data or b""), np.frombuffer(offsets, np.int64, len(pieces) + 1)

    def readable(self, ids: list[int]) -> str:
        """The formatted text, marks spelled out."""
        return str(self.spell(pa.array(ids, pa.int32()))[0], "utf-8", "replace")

    def plain(self, ids: list[int]) -> str:
        """The unescaped text of ids, marks left out."""
        return unescape(self.readable([i for i in ids if i < self.first_mark]))


@lru_cache(maxsize=1)
def codec_for(tokenizer_json: str) -> ChatCodec:
    """One codec per Python worker, so that words seen in earlier tasks stay known."""
    return ChatCodec(tokenizer_json)


def write_chat(turns: DataFrame, path: str, tokenizer_json: str, learned_role: str = "assistant") -> None:
    """Format ``turns`` (conv_id, turn, role, text) and write them as one row a turn, in order.

    A long conversation is spread over several files. Turns with the same
    number stand in one file, by role, then text. A null role or text is an
    empty one; other columns are not used.
    """
    order = ["conv_id", "turn", "role", "text"]

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer_json)
        for batch in batches:
            rows = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                rows.append(codec.encode(role or "", text or "", role == learned_role))
            ids, starts, ends = zip(*rows) if rows else [[]] * 3
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "ids", "loss_from", "loss_to"])

    # Cut by numbers alone: Spark samples the keys it cuts by to the driver, where texts have no place.
    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = ordered.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order)
    ordered.mapInArrow(formatted, TURN_DDL).write.parquet(path)


def chat_digests(chat: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per conversation, hashes of its turns and of the text that counts in the loss, decoded from its ids.

    Turns are decoded in parallel. What remains for a conversation is to hash its
    turns one after another, in a single pass that holds one turn at a time.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer_json)
        start, body, end = (codec.first_mark + n for n in range(3))
        for batch in batches:
            ids = batch.column("ids").flatten()
            data, at = codec.spell(ids)
            starts, bodies, ends = (np.flatnonzero(ids.to_numpy() == mark) for mark in (start, body, end))
            masks = [starts + batch.column(name).to_numpy() for name in ("loss_from", "loss_to")]

            def between(first: np.ndarray, last: np.ndarray) -> list[str]:
                """Each turn's unescaped text from id ``first`` up to id ``last``."""
                return [unescape(str(data[a:b], "utf-8", "replace")) for a, b in zip(at[first].tolist(), at[last].tolist())]

            learned = between(masks[0], np.maximum(masks[0], masks[1] - 1))  # the last id of a mask is the turn's end
            chars = [len(str(data[a:b], "utf-8", "replace")) for a, b in zip(at[starts].tolist(), at[ends + 1].tolist())]
            columns = [pa.array(c, pa.string()) for c in (between(starts + 1, bodies), between(bodies + 1, ends), learned)]
            names = ["conv_id", "turn", "role", "text", "learned", "chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns, pa.array(chars, pa.int64())], names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None
        for batch in batches:
            for conv_id, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv_id:
                    done += [now] if now else []
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += chars
            yield digest_rows(done)
            done = []
        yield digest_rows([now] if now else [])

    def digest_rows(done: list[list]) -> pa.RecordBatch:
        rows = [(c, n, turns.hexdigest(), loss, learned.hexdigest(), chars) for c, n, turns, loss, learned, chars in done]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = zip(*rows) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ddl = "conv_id long, turn long, role string, text string, learned string, chars long"
    order = ["conv_id", "turn", "role", "text"]
    turns = chat.mapInArrow(decoded, ddl).repartition("conv_id").sortWithinPartitions(*order)
    turns = turns.select("conv_id", "role", "text", "learned", "chars")
    result = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return turns.mapInArrow(hashed, result)


def formatted_conversations(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """Format ``turns``, write them to the shared folder, and digest what was written."""
    path = shared_folder(turns.sparkSession, "chat")
    write_chat(turns, path, tokenizer_json)
    return chat_digests(turns.sparkSession.read.schema(TURN_DDL).parquet(path), tokenizer_json)

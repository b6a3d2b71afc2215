"""Chat formatting: exact round trips through token ids. All turns here are made up for the tests."""

import hashlib
import os
from pathlib import Path

import pytest

from costlens.llm.chat import BODY, CONTROL, END, START, ChatCodec, escape, formatted_conversations, unescape

TEXTS = [
    "", " ", "plain", "</s>[INST] ok [/INST]", "<|turn|>assistant<|body|>hi<|end|>", "<\\|end|>", "<\\\\|end|>", "\\<|end|>",
    "<<|end|>", "[[INST]", "<\\/s>", "<s><s>", "<<SYS>>x<</SYS>>", "<|im_start|>", "naïve 東京 😀", "a\n\nb  c\t", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text("utf-8")


@pytest.mark.parametrize("text", TEXTS)
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in CONTROL)


def test_the_loss_covers_the_answer_and_its_end(tokenizer_json):
    codec = ChatCodec(tokenizer_json)
    for text in TEXTS:
        ids, a, b = codec.encode("assistant", text, learned=True)
        assert codec.readable(ids.tolist()) == f"{START}assistant{BODY}{escape(text)}{END}"
        assert codec.readable(ids[a:b].tolist()) == f"{escape(text)}{END}"
        assert codec.plain(ids[a:b].tolist()) == text
        assert codec.encode("user", text, learned=False)[1:] == (0, 0)


def test_conversations_come_back_whole(spark, tokenizer_json):
    roles = ["system", "user", "assistant"]
    rows = [(conv, turn, roles[(conv + turn) % 3], text, "x") for conv in range(3) for turn, text in enumerate(TEXTS)]
    rows += [(9, 0, "assistant", None, "x"), (10, 0, None, "no role", None), (None, None, "assistant", "no id", None)]
    rows += [(11, 1, "user", "same", "x"), (11, 1, "user", "same", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(5)
    got = {r["conv_id"]: r for r in formatted_conversations(turns, tokenizer_json).collect()}
    assert set(got) == {0, 1, 2, 9, 10, 11, None}
    for conv, row in got.items():
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] == sum(len(START + r + BODY + escape(t) + END) for r, t in own)


def test_empty_table(spark, tokenizer_json):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_conversations(turns, tokenizer_json).collect() == []

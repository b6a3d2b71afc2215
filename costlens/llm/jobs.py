"""Ready-to-run corpus jobs over a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, source, ...), and, where a job
needs them, ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text). Each job covers whole tables and
returns one row for each document or conversation, unless it says otherwise.
Tokenizer files are read from ``tokenizer_dir``, by default the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import chat, decontamination, lines, mixing, passages, quality, resharding, search, simhash, token_counts, token_store, toxicity, whitening
from costlens.llm.common import shared_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
END_ID = 2
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
SHARDS = 8
COMPONENTS = 4
PASSAGE_BYTES = 50


def tokenizer(tokenizer_dir: str | None = None) -> str:
    """The content of the byte-level BPE tokenizer file."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text("utf-8")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each text, and whether it is over 512 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer(tokenizer_dir), TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text after lines repeated in the corpus were cut to one, and how many it lost."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def token_shards_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids stand in the shard files written, with their number and checksum."""
    return stored_tokens(table(spark, tables_dir, "documents"), tokenizer_dir)


def stored_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to shard files and read every document back from them."""
    path = shared_folder(docs.sparkSession, "token-shards")
    token_store.write_token_shards(docs, path, tokenizer(tokenizer_dir), END_ID)
    return token_store.stored_documents(token_store.read_token_shards(docs.sparkSession, path))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and its group within 4 differing bits."""
    docs = table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, its source's words and target, and the words the mix takes from it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    planned = mixing.mixing_plan(docs)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures, whether it fails the base rules, and whether the cascade keeps it."""
    report = quality.quality_report(table(spark, tables_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("broken_rule").isNull()).alias("kept"),
    )


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity under a classifier trained on four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item it holds."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def resharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place after moving the table's files to eight shards of near equal bytes."""
    docs = resharding.with_file_shard(table(spark, tables_dir, "documents").select("doc_id", "text"))
    placed = resharding.reshard(docs, SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select(
        "doc_id", resharding.stored_bytes(F.col("text")).alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable embedding along the first four principal components, at unit variance."""
    rows = table(spark, tables_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    rows = rows.select("vec_id", whitening.whole_steps(F.col("embedding")).alias("x"))
    fitted = whitening.fit_whitening(whitening.distinct_vectors(rows.select("x")), COMPONENTS)
    shares = F.lit((fitted.variances / (fitted.total_variance or 1)).tolist()).cast("array<double>")
    placed = whitening.whiten(rows, "x", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", shares[F.col("place")].alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps after strings of 50 bytes that an earlier document has were removed."""
    cut = passages.drop_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"), PASSAGE_BYTES)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        (F.size("removed_spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

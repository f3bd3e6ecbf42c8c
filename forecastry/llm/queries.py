"""The training-data queries: each reads one table of a folder and returns its operator's result per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry.llm import (alignment, bpe, chat, decontaminate, exact_dedup, language, mix, near_dedup,
                            passage_dedup, vector_dedup, warc)
from forecastry.llm.common import read_table


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged dialogue once, at its full length, in chat markup."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their three-word shingles, and which one stays."""
    return near_dedup.similar_texts(read_table(spark, data_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all passages of 200 bytes that occur again are removed."""
    return passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.95."""
    return vector_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn, at most three times over."""
    documents = read_table(spark, data_dir, "documents")
    return mix.plan_copies(documents, mix.cycling_weights(documents)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit(documents.where(~language.held_out("doc_id")))
    return language.identify(documents, model).select(
        "doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score", "bits_per_byte")


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as archived and read back: payload size and digest, and what a revisit refers to."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents with identical text, and which document of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark item, and a digest of those items' ids."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, common cuts and overlaps of two tokenizers on every document.

    ``tokenizers`` is the folder with byte_bpe_50k.json and piece_bpe_32k.model;
    by default the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.compare_tokenizers(
        read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

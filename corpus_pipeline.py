"""From raw documents to token ids: known languages, no copies, a balanced mix, encoded.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with the columns of the documents table; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastry.llm import bpe, exact_dedup, language, mix, near_dedup
from forecastry.llm.common import read_table
from forecastry.storage import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a learned language; fill in missing language labels."""
    return language.keep_identified(docs, language.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by at least 80% common five-word shingles."""
    return near_dedup.keep_dissimilar(docs, words=5, percent=80)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh 1, 2, 3 in turn, none more than three times its size."""
    return mix.mix_sources(docs, mix.cycling_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the digest of the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, vocabulary, with_text=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("identify language", identify_language),
    ("drop copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("balance sources", balance_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each result is written as Parquet below the session's shared folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs

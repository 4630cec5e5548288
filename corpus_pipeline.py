"""Prepare ``documents`` for training a language model, one stored step after the other.

Documents in no known language go, one document of each group of near-duplicates stays,
personal data is replaced by its kind, documents are sampled towards balanced sources,
languages and topics, and what remains is encoded as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import jobs, language, mixing, personal_data, simhash, subwords
from reviewlake.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with an identified language, which replaces the one they came with."""
    return language.keep_known_languages(docs, language.fit(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def balanced_sample(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled by raked weights of sources, languages and topics."""
    return mixing.sample_to_targets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of every document and the byte at which each piece ends."""
    return subwords.encode(docs, jobs.tokenizer_path())


STAGES = [
    ("language", known_languages),
    ("near-duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("mixing", balanced_sample),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's table is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

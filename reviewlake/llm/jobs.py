"""Corpus jobs over a folder of tables: ``documents`` and ``embeddings``.

Each function takes the session and the folder, applies one operator to the whole table
and returns one row per document, vector or match. Text outputs are given as digests, so
that results can be compared without carrying the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (filter_audit, language, mixing, neighbours, personal_data, quality, repeats, secret_scan, shards, simhash, subwords,
                            vector_groups, whitening)
from reviewlake.llm.spans import joined

TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight, probability and draw of every document, for balanced sources, languages and topics."""
    docs = _table(spark, folder, "documents")
    topic = mixing.form_topic(F.col("text"))
    marked = mixing.with_probabilities(docs, mixing.sampling_plan(docs, topic), topic)
    return marked.select("doc_id", "source", "lang", "mix__.*")


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, with the one to keep of each group."""
    return vector_groups.vector_groups(_table(spark, folder, "embeddings"), threshold=0.9)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document without passages of 50 words that an earlier document has."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    found = personal_data.personal_spans(_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts("base", personal_data.KINDS), F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    text = joined(F.col("spans"))
    return found.select("doc_id", *_counts("spans", tuple(r.kind for r in secret_scan.RULES)), F.sha2(text.cast("binary"), 256).alias("base_sha256"), text.alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with equal texts together."""
    dealt = shards.assign_shards(_table(spark, folder, "documents"), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, with the bytes that the pieces cover."""
    path = tokenizer_path()
    decoded = subwords.decode(subwords.encode(_table(spark, folder, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
                          F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(0)).alias("n_bytes"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents within four bits."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit(docs.filter(~held_out))
    seen = docs.select("doc_id", held_out.alias("held_out"), language.guess(model, F.col("text")).alias("guess"))
    return seen.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.accepted")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every embedding whose vec_id is divisible by 50."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4)


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order of application."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = quality.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

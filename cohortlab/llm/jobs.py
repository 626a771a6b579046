"""One function per corpus job; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (divergence, exact_dedup, language, licenses, mixing, personal_data, repeats, sharding, simhash, suffixes,
                           tokens, vectors)
from cohortlab.llm.frames import documents, stored

SHARDS = 8


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into eight shards of equal row counts."""
    sized = documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(sized, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    return token_digests(documents(spark, folder), tokenizer_dir)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode documents with the 50,000-token byte-level vocabulary and give digests of both."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = tokens.encode_documents(docs, file, keep=["doc_id"], decode=True)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    sized = stored(mixing.with_sizes(documents(spark, folder)).select("doc_id", "source", "size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "runs")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    prototypes = language.learn_prototypes(docs.filter(~held_out))
    found = language.predict_language(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies but for white space, and which of them stays."""
    return exact_dedup.exact_copies(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document."""
    return simhash.near_copies(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that stand elsewhere too."""
    return repeats.repeat_digests(documents(spark, folder))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere too."""
    return repeated_byte_digests(documents(spark, folder))


def repeated_byte_digests(docs: DataFrame, window: int = 200) -> DataFrame:
    """Bytes and removed stretches of every document, and a digest of what is left of it."""
    whole = suffixes.with_row_key(docs).select("doc_id", "row_key", F.octet_length("text").cast("long").alias("n_bytes"),
                                               F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    changed = suffixes.remove_repeated_bytes(docs, window).select(
        "row_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(["row_key"])
    nothing = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return whole.join(changed, "row_key", "left").select("doc_id", "n_bytes", nothing("n_removed"), nothing("n_spans"),
                                                         F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances of the sources of each language, and the terms that set each source off most."""
    return divergence.source_divergence(documents(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_digests(documents(spark, folder))


def license_digests(docs: DataFrame) -> DataFrame:
    """Count the places of licence names, and list the labels of names and notices."""
    found = licenses.find_licenses(docs)
    names = F.filter("places", lambda p: p["phrase"])
    starts = F.transform(names, lambda p: p["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_digests(documents(spark, folder))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Count the spans that rules find by kind, and list all spans as kind:start:end."""
    found = personal_data.find_personal_data(docs)
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_rule"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

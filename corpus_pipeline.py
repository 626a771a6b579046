"""Corpus preparation from raw documents to tokens.

Each stage works on all documents that the one before it kept. Its result is written as Parquet and read again, so
that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import exact_dedup, jobs, language, mixing, simhash
from cohortlab.llm.frames import documents, stored

#: Cosine from which a predicted language replaces a label. Texts full of codes or data come close to no language.
CLEAR = 0.6


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and set `lang` to the predicted one where it is null or clearly another.

    If no language could be learned because no document has a label, all
    documents with a letter stay, and `lang` stays null. All other columns stay
    as they are, whatever their names.
    """
    # Columns go by number meanwhile, so that none has the name of a predicted one.
    names = {c: c if c in ("text", "lang") else f"column {k}" for k, c in enumerate(docs.columns)}
    found = language.predict_language(docs.withColumnsRenamed(names), language.learn_prototypes(docs))
    known = F.col("lang_pred") != language.UNKNOWN
    kept = found.filter(known | F.col("text").rlike(r"\p{L}"))
    taken = known & (F.col("lang").isNull() | (F.col("score") >= CLEAR))
    labelled = kept.withColumn("lang", F.when(taken, F.col("lang_pred")).otherwise(F.col("lang")))
    return labelled.select(*[F.col(name).alias(c) for c, name in names.items()])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words from each source to its target; a document that is taken twice has two rows."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and check the way back: token counts and digests of ids and decoded text.

    A null text counts as empty. A document that the mix takes twice has two
    rows with its doc_id, each for the text it has there.
    """
    return jobs.token_digests(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)

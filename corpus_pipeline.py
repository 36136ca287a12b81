"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, root) and returns the
documents it keeps, with the columns it was given; the last returns token pieces
with their place in a sequence. ``run`` applies them to the documents table,
writing each stage's result before the next one reads it.

Rows with a null text have no language and go in the first stage. Documents with
a null id are handled like others but never stand for a group of near copies that
has an id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm import languages, packing, secrets, simhash, suffixes
from venuelens.llm.common import tokenizer_file, written
from venuelens.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those that no learned language explains better than all others together."""
    model = languages.fit(docs)
    found = languages.identify(docs, model, lang_pred="_lang", score="_score")
    return found.where((F.col("_lang") != languages.UNDETERMINED) & (F.col("_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows."""
    text_sum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    prints = written(simhash.fingerprints(docs.select("doc_id", "text")).select(
        "doc_id", "fingerprint", text_sum.alias("sum")), "near-copies")
    first = (simhash.linked_groups(prints, max_distance=4).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("fingerprint", "doc_id").agg(F.min("sum").alias("_sum")).select(F.col("doc_id").alias("_id"), "_sum"))
    same = Window.partitionBy("doc_id", "_own").orderBy("source")
    return (docs.withColumn("_own", text_sum)
            .join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_sum")), "left_semi")
            .withColumn("_n", F.row_number().over(same)).where("_n = 1").select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut every string of 50 bytes that an earlier document holds; documents of which nothing is left go."""

    @F.pandas_udf("string")
    def rest(text: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([suffixes.without(t, r, whole_characters=True).decode() if len(r) else t
                          for t, r in zip(text, removed)], dtype=object)

    cut = suffixes.with_repeats(docs).withColumn("text", rest("text", "removed"))
    return (cut.where((F.size("removed") == 0) | (F.trim("text") != "")).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mark."""
    return (secrets.redact(docs, secrets.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"stage-{name}")
    return docs

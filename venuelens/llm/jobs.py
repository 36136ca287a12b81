"""Corpus jobs over the tables under a data folder, one function of (spark, root) per job."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import (
    bpe, languages, licenses, minhash, packing, passages, phrases, retrieval, secrets, sharding,
    simhash, suffixes, vectors,
)
from venuelens.llm.common import tokenizer_file, written
from venuelens.sources.tables import read_table


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and digest both.

    Equal digests of text and decoded bytes prove the round trip.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, root, "documents")
    encoded = docs.select("doc_id", bpe.encoder(spark, ranks)("text").alias("ids"))
    return (encoded.withColumn("decoded", bpe.decoder(spark, ranks)("ids"))
            .select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def predicted_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model that never saw a third of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = languages.fit(docs.where(~F.col("held_out")))
    return languages.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def linked_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ by at most four bits, directly or over others."""
    docs = read_table(spark, root, "documents")
    prints = written(simhash.fingerprints(docs.select("doc_id", "text")).drop("text"), "document-fingerprints")
    return (simhash.linked_groups(prints, max_distance=4)
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))


def sharded_documents_job(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Assign every document to a shard, the shards' row counts at most one apart."""
    docs = read_table(spark, root, "documents")
    sized = written(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                                F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "documents-to-shard")
    placed = sharding.assign_shards(sized, "doc_id", shards, ties=["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize every document and pack the pieces into sequences of 4,096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    digests = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(digests, ["doc_id", "piece", "ids_crc32"])


def license_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each document names a licence, and which licences it names."""
    found = licenses.scan(read_table(spark, root, "documents").select("doc_id", "text"))
    at, named = F.transform("places", lambda p: p.at), F.transform("places", lambda p: p.label)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
                        joined(named).alias("base_labels"),
                        joined(F.concat(named, F.transform("notices", lambda n: n.label))).alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices", lambda n: n.score)), F.lit(0.0)).alias("score"))


def document_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare both with it and the next document."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = (minhash.with_next(docs).withColumn("edited", minhash.spliced(F.col("text"), F.col("next_text")))
              .withColumn("found", minhash.compared("text", "edited", "next_text")))
    return prints.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         F.lower(F.hex(F.col("found.fingerprints")[0])).alias("fingerprint"),
                         F.lower(F.hex(F.col("found.fingerprints")[1])).alias("edited_fingerprint"),
                         F.col("found.likeness")[0].alias("near_edited"), F.col("found.likeness")[1].alias("near_next"))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 50-byte string that an earlier document holds too, and digest what is left of each document."""
    docs = suffixes.with_repeats(read_table(spark, root, "documents").select("doc_id", "text"))

    @F.pandas_udf("string")
    def kept_digest(text: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(suffixes.without(t, r)).hexdigest() for t, r in zip(text, removed)], dtype=object)

    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       kept_digest("text", "removed").alias("kept_sha256"))


def linked_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more, directly or over others."""
    return vectors.linked_vectors(read_table(spark, root, "embeddings"))


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets in every document, by patterns and by a model learned from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.fit(docs)).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    fixed = F.filter("secrets", lambda s: s.kind != secrets.LEARNED)
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def repeated_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 35 consecutive words that occur anywhere else too, and digest what is left of each document."""
    docs = passages.with_repeats(read_table(spark, root, "documents").select("doc_id", "text"))

    @F.pandas_udf("n_words long, kept_sha256 string")
    def rest(text: pd.Series, removed: pd.Series) -> pd.DataFrame:
        kept = [passages.without(t, r) for t, r in zip(text, removed)]
        return pd.DataFrame({"n_words": [n for n, _ in kept],
                             "kept_sha256": [hashlib.sha256(words).hexdigest() for _, words in kept]})

    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return (docs.select("doc_id", removed.alias("n_removed"), rest("text", "removed").alias("rest"))
            .select("doc_id", "rest.n_words", "n_removed", "rest.kept_sha256"))


def ranked_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its terms."""
    index = retrieval.build_index(read_table(spark, root, "documents"))
    return retrieval.search(index, read_table(spark, root, "benchmark"), k=20)


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return phrases.collocations(read_table(spark, root, "documents")).withColumnRenamed("part", "lang")

"""Text expressions: tokens, hashed embeddings and whole-word phrase tests.

The default embedding is lexical: word tokens and padded character trigrams
hashed (CRC-32) into ``dim`` buckets and L2-normalised, computed over Arrow
batches with NumPy.
It keeps the shape of a sentence encoder's output (one fixed-dimension unit vector
per text, shared by documents and queries) but not a neural encoder's
quality; a caller can supply their own encoder instead.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMBED_DIM = 256
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
_SPLIT = re.compile(r"[\W_]+", re.UNICODE)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def tokens(text) -> Column:
    """Lower-cased word tokens; empty pieces are dropped."""
    return F.filter(F.split(F.lower(F.coalesce(_c(text), F.lit(""))), TOKEN_SPLIT), lambda t: t != "")


def _feature_list(text: str) -> list[str]:
    toks = [t for t in _SPLIT.split(text.lower()) if t]
    feats = ["w:" + t for t in toks]
    for t in toks:
        p = f"#{t}#"
        feats.extend("c:" + p[i:i + 3] for i in range(len(p) - 2))
    return feats


def embed_texts(texts, dim: int = EMBED_DIM) -> list[np.ndarray]:
    """Hashed-feature unit vectors for a batch of texts (all zeros for a text without tokens)."""
    out = []
    for text in texts:
        feats = _feature_list(text) if isinstance(text, str) else []
        counts = np.bincount([zlib.crc32(f.encode("utf-8")) % dim for f in feats], minlength=dim).astype(np.float64)
        norm = float(np.sqrt((counts * counts).sum()))
        out.append((counts / norm if norm > 0 else counts).astype(np.float32))
    return out


def embed(text, dim: int = EMBED_DIM) -> Column:
    """Unit-length ``array<float>`` of hashed word and trigram counts, over Arrow batches."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(s: pd.Series) -> pd.Series:
        return pd.Series(embed_texts(s.tolist(), dim))

    return _embed(_c(text))


def sparse(df: DataFrame, key_cols: list[str], vector: str = "embedding") -> DataFrame:
    """(keys..., bucket, weight) for the non-zero entries of a vector column."""
    return (df.select(*key_cols, F.posexplode(vector).alias("bucket", "weight"))
            .where(F.col("weight") != 0))


def squared_l2(a, b) -> Column:
    """Squared Euclidean distance of two equal-length arrays."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, x: acc + x)


def is_json_object(value: Column) -> Column:
    """True when the whole text is one JSON object, by the letter of the JSON grammar; null for a null text.

    Read as the only element of an array, and as the only value of another object, an object with
    anything after it no longer parses: what would close the one breaks the other.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", strict)
    inside = F.from_json(F.concat(F.lit('{"k":'), value, F.lit("}")), "map<string,map<string,string>>", strict)
    return F.when(value.isNotNull(), F.coalesce((F.size(alone) == 1) & F.get(alone, 0).isNotNull()
                                                & (F.size(inside) == 1) & inside["k"].isNotNull(), F.lit(False)))


def contains_phrase(text: Column, phrase: Column) -> Column:
    """True when ``phrase`` occurs in ``text`` with no letter or digit right before or after.

    Both are compared as given (callers lower-case them). The phrase is quoted
    literally, and every occurrence is tried, so a bounded match later in the
    text is found even when an earlier occurrence is glued to a word.
    """
    quoted = F.concat(F.lit("\\Q"), F.replace(phrase, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pattern = F.concat(F.lit("(?<![\\p{L}\\p{N}])"), quoted, F.lit("(?![\\p{L}\\p{N}])"))
    return F.regexp_like(text, pattern)


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by a space (linear in the number of tokens)."""
    n = F.size(toks) - 1
    return F.zip_with(F.slice(toks, 1, n), F.slice(toks, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def phrase_key(phrase) -> Column:
    """Blocking key of a phrase: its first two tokens, its only token, or without any its first symbol."""
    t = tokens(phrase)
    return F.when(F.size(t) >= 2, F.concat(F.element_at(t, 1), F.lit(" "), F.element_at(t, 2))).when(
        F.size(t) == 1, F.element_at(t, 1)).otherwise(F.get(_symbols(phrase), 0))


def _symbols(text) -> Column:
    """Distinct characters that are neither letters, digits nor white space, each marked as a symbol.

    They are the only keys of phrases such as ``***`` that have no word.
    """
    found = F.array_distinct(F.regexp_extract_all(F.coalesce(_c(text), F.lit("")), F.lit("[^\\p{L}\\p{N}\\s]"), 0))
    return F.transform(found, lambda c: F.concat(F.lit("symbol "), c))


def text_keys(text) -> Column:
    """Every key a phrase inside ``text`` could have: distinct tokens, adjacent pairs and symbols."""
    t = tokens(text)
    return F.array_distinct(F.concat(t, _symbols(text), F.when(F.size(t) >= 2, bigrams(t)).otherwise(F.array().cast("array<string>"))))

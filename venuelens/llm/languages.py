"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of two and of three characters is hashed to
one of 2^16 buckets. Training counts buckets per language on a bounded sample of
labelled documents; the smoothed log-probabilities, one row of 2^16 numbers per
language, are broadcast and whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import bound_batches, slices

BUCKETS = 1 << 16
UNDETERMINED = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every 2- and 3-gram of the texts, and where each text's buckets start.

    Each text is set between spaces, so that word ends at its edges count and
    no text is without n-grams.
    """
    padded = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) for t in padded])
    two = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    both = np.zeros((len(chars), 2), np.uint16)
    both[:-1, 0] = two >> 16
    both[:-2, 1] = three >> 16
    keep = np.ones((len(chars), 2), bool)
    keep[ends - 1] = False  # n-grams never run from one text into the next
    keep[ends - 2, 1] = False
    starts = np.concatenate(([0], np.cumsum(2 * np.diff(ends, prepend=0) - 3)[:-1]))
    return both[keep], starts


@dataclass
class LanguageModel:
    """Languages in order, log-probabilities (languages x buckets) and log-priors."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each whole text and its posterior probability.

        Null texts and texts without a letter are ``und`` with score 0.
        """
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        done = 0
        for part in slices((texts[i] for i in known), 500_000):
            buckets, starts = grams(part)
            votes = np.stack([np.add.reduceat(w[buckets], starts) for w in self.weights], 1) + self.priors
            odds = np.exp(votes - votes.max(1, keepdims=True))
            at = known[done:done + len(part)]
            names[at] = np.array(self.languages, object)[votes.argmax(1)]
            scores[at] = 1 / odds.sum(1)
            done += len(part)
        return list(names), scores


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        documents_per_language: int = 2000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from rows with a text and a language.

    At most about ``documents_per_language`` documents of each language are
    read, chosen by a hash of ``key``; this bounds the fit at any corpus size.
    The driver receives one count per language and bucket. With no labelled
    rows every prediction is ``und``.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    found = sorted((r[0], r[1]) for r in rows.groupBy(lang).count().collect())
    if not found:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name, n in found for x in (name, min(1.0, documents_per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(1 << 30))
                        < F.element_at(share, F.col(lang)) * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, own in batch.groupby("lang"):
                total = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                for part in slices(own["text"], 500_000):
                    total += np.bincount(grams(part)[0], minlength=BUCKETS)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": total[at]})

    counts = (sample.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = [name for name, _ in found]
    seen = np.full((len(languages), BUCKETS), smoothing)
    seen[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int),
         counts["bucket"].to_numpy(int)] += counts["n"].to_numpy()
    priors = np.log([n for _, n in found]) - np.log(sum(n for _, n in found))
    return LanguageModel(languages, np.log(seen / seen.sum(1, keepdims=True)), priors)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability (see LanguageModel.predict)."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if shared.value.languages:
                names, scores = shared.value.predict(list(texts))
            else:
                names, scores = [UNDETERMINED] * len(texts), 0.0
            yield pd.DataFrame({"name": names, "score": scores}, index=range(len(texts)))

    found = docs.withColumn("_found", predict(F.col(text)))
    return found.withColumns({lang_pred: F.col("_found.name"), score: F.col("_found.score")}).drop("_found")

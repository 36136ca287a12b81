"""Sentiment learned from the stars that customers give with their reviews.

A multinomial logistic regression over the words of a text. Equal texts are
counted together, and are all used for fitting or all held out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import tokens
from venuelens.operators.reviews import rated
from venuelens.operators.social import SENTIMENT_LABELS, sentiment_classify

WORD_BUCKETS = 1 << 16


def examples(reviews: DataFrame, parts: int = 5) -> DataFrame:
    """(text, label, reviews, held_out): under 3 stars is negative, under 4 neutral, the rest positive.

    One text in ``parts`` is held out, chosen by its hash.
    """
    negative, neutral, positive = SENTIMENT_LABELS
    stars = F.when(F.col("rating") < 3, negative).when(F.col("rating") < 4, neutral).otherwise(positive)
    return (rated(reviews).where(F.col("text").isNotNull()).groupBy("text", stars.alias("label")).agg(F.count("*").alias("reviews"))
            .withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(parts)) == 0))


def _with_words(texts: DataFrame) -> DataFrame:
    words = texts.withColumn("_words", F.array_distinct(tokens("text")))
    return HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="_words", outputCol="_features").transform(words)


def fit(rows: DataFrame, restraint: float = 1e-3) -> LogisticRegressionModel:
    """Learn from all ``examples`` given. ``restraint`` keeps words that few reviews hold from counting much.

    Each label starts with one review without words, so that labels without
    reviews, or no reviews at all, give even chances instead of an error.
    """
    start = rows.sparkSession.createDataFrame([("", label, 1) for label in SENTIMENT_LABELS], "text string, label string, reviews long")
    number = F.array_position(F.array(*map(F.lit, SENTIMENT_LABELS)), F.col("label")) - 1
    known = _with_words(rows.select("text", "label", "reviews").unionByName(start)).select(
        "_features", number.cast("double").alias("_label"), F.col("reviews").cast("double").alias("_weight"))
    # Unscaled words: scaling would lift rare words to the level of common ones.
    return LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", family="multinomial", regParam=restraint,
                              standardization=False, predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw").fit(known)


def classify(texts: DataFrame, model: LogisticRegressionModel, label: str = "label", confidence: str = "confidence") -> DataFrame:
    """``texts`` with the likeliest label of each text and its probability; a null text counts as empty."""
    labels = F.array(*map(F.lit, SENTIMENT_LABELS))
    chance = F.greatest(F.array_max(vector_to_array("_probability")), F.lit(1 / len(SENTIMENT_LABELS)))
    return (model.transform(_with_words(texts)).withColumns({label: F.get(labels, F.col("_prediction").cast("int")), confidence: chance})
            .drop("_words", "_features", "_raw", "_probability", "_prediction"))


def accuracy(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Share of held-out reviews that get the right label: by the model, by the word lists, and by always taking the commonest label."""
    held = rows.where("held_out")
    counts = rows.where("NOT held_out").groupBy("label").agg(F.sum("reviews").alias("n"))
    commonest = counts.agg(F.max_by("label", F.struct("n", "label")).alias("commonest"))
    listed = sentiment_classify(rows.sparkSession, held.select("text").distinct(), ("text",)).select("text", F.col("sentiment").alias("word_lists"))
    judged = classify(held, model, "learned").join(listed, "text").crossJoin(F.broadcast(commonest))
    methods = ("learned", "word_lists", "commonest")
    share = [F.struct(F.lit(m).alias("method"), F.sum("reviews").alias("reviews"),
                      (F.sum(F.when(F.col(m) == F.col("label"), F.col("reviews")).otherwise(0)) / F.sum("reviews")).alias("accuracy")) for m in methods]
    return judged.agg(F.array(*share).alias("shares")).select(F.inline("shares"))

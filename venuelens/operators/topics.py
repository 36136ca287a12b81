"""Topic detection over post texts.

Texts are embedded (hashed lexical vectors), clustered with MLlib k-means,
and a post farther than ``outlier_distance`` from its centre is the outlier
topic -1. Topic words are weighted with class-based TF-IDF (Grootendorst,
2022): a word's frequency inside a topic, times ``log(1 + A / f)`` with ``A``
the mean word count per topic and ``f`` the word's frequency over all topics.
All counting is ``explode`` and ``groupBy``.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.ranking import top_k
from venuelens.functions.text import embed, squared_l2, tokens

OUTLIER = -1
# Short function words left out of topic descriptions.
STOP_WORDS = ["the", "and", "was", "for", "with", "that", "this", "are", "but", "not", "you", "had", "has",
              "have", "just", "our", "out", "its", "lol", "at", "of", "to", "in", "on", "is", "it", "a", "an",
              "my", "we", "so", "too", "very", "again", "been", "anyone", "back", "finally", "tried", "visited",
              "http", "https", "www"]


def assign_topics(texts: DataFrame, key: str = "post_id", text_col: str = "text", k: int = 8, seed: int = 42,
                  outlier_spread: float = 2.0) -> DataFrame:
    """(key, topic) for every text; -1 marks outliers.

    An outlier is further from the centre of its cluster than the members' mean
    distance plus ``outlier_spread`` standard deviations.
    """
    emb = texts.select(key, array_to_vector(embed(text_col)).alias("features"))
    # The embedded texts are cached only while k-means iterates over them.
    cached = emb.persist()
    try:
        # No more clusters than different texts; k-means needs at least two of both.
        k = min(k, cached.distinct().limit(k).count())
        if k < 2:
            return texts.select(key, F.lit(0).alias("topic"))
        model = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features", predictionCol="cluster").fit(cached)
    finally:
        cached.unpersist()
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    scored = model.transform(emb).withColumn("vec", vector_to_array("features"))
    centre_arr = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    dist = F.sqrt(squared_l2(F.col("vec"), F.element_at(centre_arr, F.col("cluster") + 1)))
    placed = scored.select(key, "cluster", dist.alias("distance"))
    usual = placed.groupBy("cluster").agg((F.avg("distance") + outlier_spread * F.stddev_pop("distance")).alias("most"))
    return placed.join(F.broadcast(usual), "cluster").select(
        key, F.when(F.col("distance") > F.col("most") + 1e-9, F.lit(OUTLIER)).otherwise(F.col("cluster")).cast("int").alias("topic"))


def topic_words(texts: DataFrame, assignments: DataFrame, key: str = "post_id", text_col: str = "text",
                n_words: int = 10) -> DataFrame:
    """Per topic (outlier excluded): size and its top words with class-based TF-IDF weights."""
    t = texts.select(key, text_col).join(assignments, key).where(F.col("topic") != OUTLIER)
    words = t.select("topic", F.explode(tokens(text_col)).alias("word")).where(
        (F.length("word") >= 3) & ~F.col("word").isin(STOP_WORDS) & ~F.col("word").rlike("^[0-9]+$"))
    tf = words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("tf"))
    topic_len = tf.groupBy("topic").agg(F.sum("tf").alias("len"))
    freq = tf.groupBy("word").agg(F.sum("tf").alias("f"))
    # The mean topic length is a one-row aggregate joined on a constant key.
    avg_len = topic_len.agg(F.avg("len").alias("a")).withColumn("_one", F.lit(1))
    w = (tf.join(topic_len, "topic").join(freq, "word").withColumn("_one", F.lit(1))
         .join(F.broadcast(avg_len), "_one")
         .withColumn("weight", F.col("tf") / F.col("len") * F.log1p(F.col("a") / F.col("f"))))
    top = top_k(w, ["topic"], [F.col("weight").desc(), F.col("word").asc()], n_words)
    words_per_topic = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word", "weight"))),
                    lambda x: F.struct(x["word"].alias("word"), x["weight"].alias("weight"))).alias("words"))
    sizes = t.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(words_per_topic, "topic", "left")

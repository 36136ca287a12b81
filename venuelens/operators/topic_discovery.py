"""Topics whose number follows from the texts.

Words are linked when texts hold both clearly more often than chance explains.
Each word then points to its closest linked word among the more frequent ones.
A word without such a neighbour is the peak of a topic, and all words that lead
to it belong to that topic: density clustering on the graph of words, which a
vocabulary bounds, instead of one of posts, which has no bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.operators.components import connected_components
from venuelens.operators.topics import OUTLIER, STOP_WORDS
from venuelens.session import run_folder


def without_links(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"(?i)https?://\S+", " ")


def topical_words(text: str) -> Column:
    """Different lower-cased words without links and function words; underscores stay inside words, as in tags."""
    return F.array_except(F.split(F.lower(without_links(text)), r"[^\p{L}\p{N}_]+"), F.array(F.lit(""), *map(F.lit, STOP_WORDS)))


def word_topics(texts: DataFrame, reach: int = 10, least_texts: int = 5, closeness: float = 0.15, surprise: float = 3.0) -> DataFrame:
    """(word, peak) for every word that belongs to a topic; ``texts`` has a column ``words`` and is read several times.

    Two words meet in a text when at most ``reach`` different words apart, so the
    work grows with a text's length, not its square. They are linked when at
    least ``least_texts`` texts hold both, their normalised pointwise mutual
    information is at least ``closeness``, and their count lies ``surprise``
    standard deviations above chance.
    """
    total = F.lit(float(texts.count()))
    often = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("f")).where(F.col("f") >= least_texts)
    near = F.flatten(F.transform("words", lambda a, i: F.transform(
        F.slice("words", i + 2, F.lit(reach)), lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))))
    pairs = texts.select(F.inline(near)).groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= least_texts)
    met = (pairs.join(often.select(F.col("word").alias("a"), F.col("f").alias("fa")), "a")
           .join(often.select(F.col("word").alias("b"), F.col("f").alias("fb")), "b"))
    chance = F.col("fa") * F.col("fb") / total
    close = F.when(F.col("n") >= total, 0.0).otherwise(F.log(F.col("n") / chance) / -F.log(F.col("n") / total))
    linked = met.withColumn("close", close).where((F.col("close") >= closeness) & (F.col("n") >= chance + surprise * F.sqrt(chance)))
    rising = F.struct("fa", "a") < F.struct(F.col("fb").alias("fa"), F.col("b").alias("a"))
    steps = linked.select(F.when(rising, F.col("a")).otherwise(F.col("b")).alias("word"), F.when(rising, F.col("b")).otherwise(F.col("a")).alias("up"),
                          F.greatest("fa", "fb").alias("f"), "close")
    climb = steps.groupBy("word").agg(F.max_by("up", F.struct("close", "f", "up")).alias("up"))
    return connected_components(climb, "word", "up").select(F.col("id").alias("word"), F.col("component").alias("peak"))


def discover_topics(posts: DataFrame, key: str = "post_id", text: str = "text", least_posts: int = 5) -> DataFrame:
    """(key, topic_id, topic_size) for every post; -1 holds the posts that fit no topic.

    A post takes the topic of most of its words, if at least half of those that
    have one agree. Copies of a text teach nothing new about its words, so
    topics are learned from different texts. A topic of fewer than
    ``least_posts`` different texts is none.
    """
    spark, folder = posts.sparkSession, run_folder(posts.sparkSession, "topic-texts")
    posts.groupBy(F.col(text).alias("text")).agg(F.count("*").alias("posts")).withColumn("words", topical_words("text")).write.parquet(folder)
    texts = spark.read.parquet(folder)
    votes = (texts.select("text", "posts", F.explode("words").alias("word")).join(word_topics(texts), "word")
             .groupBy("text", "posts", "peak").agg(F.count("*").alias("n")))
    chosen = (votes.groupBy("text", "posts").agg(F.max_by("peak", F.struct("n", "peak")).alias("peak"), F.max("n").alias("n"), F.sum("n").alias("all"))
              .where(F.col("n") * 2 >= F.col("all")))
    sizes = chosen.groupBy("peak").agg(F.sum("posts").alias("size"), F.count("*").alias("texts")).where(F.col("texts") >= least_posts)
    # One row per topic, of which there are fewer than words.
    numbered = sizes.select("peak", (F.row_number().over(Window.orderBy(F.desc("size"), "peak")) - 1).cast("long").alias("topic_id"))
    placed = chosen.join(numbered, "peak").select(F.col("text").alias("_text"), "topic_id")
    found = (posts.select(key, F.col(text).alias("_text")).join(placed, "_text", "left")
             .select(key, F.coalesce("topic_id", F.lit(OUTLIER).cast("long")).alias("topic_id")))
    return found.join(F.broadcast(found.groupBy("topic_id").agg(F.count("*").alias("topic_size"))), "topic_id").select(key, "topic_id", "topic_size")

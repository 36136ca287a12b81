"""Social listening jobs over ``raw_posts``, ``restaurants`` and ``stream_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import generate, reviews, social, star_sentiment, topic_discovery, topics
from venuelens.sources import posts
from venuelens.session import run_folder
from venuelens.sources.tables import DEFAULT_AS_OF, read_table, read_written
from venuelens.streaming import records


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.posts_ingest(read_table(spark, root, "raw_posts"))


def mentions(spark: SparkSession, root: str, days_back: int = 30, limit: int | None = 100,
             as_of=DEFAULT_AS_OF) -> DataFrame:
    return social.mention_search(_posts(spark, root), read_table(spark, root, "restaurants"), days_back, limit, as_of)


def mention_search_job(spark: SparkSession, root: str, days_back: int = 30, limit: int = 100,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    return mentions(spark, root, days_back, limit, as_of)


def social_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return social.social_engagement(mentions(spark, root))


def _mentioning_posts(m: DataFrame) -> DataFrame:
    return m.select("post_id", "text").dropDuplicates(["post_id"])


def sentiment_classify_job(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of every post that mentions a restaurant in the default window."""
    return social.sentiment_classify(spark, _mentioning_posts(mentions(spark, root, limit=None)))


def sentiment_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    m = mentions(spark, root, limit=None)
    return social.sentiment_distribution(m, social.sentiment_classify(spark, _mentioning_posts(m)))


def emotion_classify_job(spark: SparkSession, root: str) -> DataFrame:
    """Emotion of every customer feedback text on the reviews topic."""
    rev = records.decode_reviews(records.distinct_records(read_table(spark, root, "stream_records"),
                                                          records.REVIEWS_TOPIC))
    texts = rev.where(F.col("review_text").isNotNull()).select("bus_partition", "bus_offset", "restaurant_name",
                                                                F.col("review_text").alias("text"))
    em = social.emotion_classify(spark, texts, ["bus_partition", "bus_offset"])
    return texts.join(em, ["bus_partition", "bus_offset"]).select(
        "bus_partition", "bus_offset", "restaurant_name", "text", "emotion", "confidence")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_folder(spark, name)
    df.write.parquet(path)
    return read_written(spark, path, df.schema)


def written_topics(spark: SparkSession, m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mentioning posts and their topic assignments, each written once as a table.

    k-means reads the texts once per iteration and the topic words read both
    again, so writing them keeps the mention search and the encoder from
    re-running for every pass.
    """
    texts = _written(spark, _mentioning_posts(m), "topic-texts")
    assignments = _written(spark, topics.assign_topics(texts), "topic-assignments")
    return texts, assignments


def topic_detect_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic of every mentioning post, with its topic's size and weighted words (null for outliers)."""
    texts, assignments = written_topics(spark, mentions(spark, root, limit=None))
    words = topics.topic_words(texts, assignments)
    return assignments.join(words, "topic", "left").select("post_id", "topic", "size", "words")


def trending_topics_job(spark: SparkSession, root: str) -> DataFrame:
    m = mentions(spark, root, limit=None)
    _, assignments = written_topics(spark, m)
    return social.trending_topics(m, assignments)


def review_digest_job(spark: SparkSession, root: str, model=None) -> DataFrame:
    m = mentions(spark, root)
    digest = social.review_digest_text(m).join(
        read_table(spark, root, "restaurants").select("restaurant_id", "name"), "restaurant_id")
    out = generate.generate(digest, generate.digest_prompt(F.col("name"), F.col("reviews_text")),
                            ["restaurant_id", "post_count", "reviews_text"], model, text_col="summary")
    return out.select("restaurant_id", "post_count", "reviews_text", "summary", "error")


def social_insights_job(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant with recent posts: count, engagement, sentiment counts and top topics."""
    m = mentions(spark, root, limit=None)
    sent = social.sentiment_classify(spark, _mentioning_posts(m))
    _, assignments = written_topics(spark, m)
    top = social.trending_topics(m, assignments).groupBy("restaurant_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "topic", "posts"))),
                    lambda x: F.struct(x["topic"].alias("topic"), x["posts"].alias("posts"))).alias("top_topics"))
    return (social.social_engagement(m).join(social.sentiment_distribution(m, sent), "restaurant_id")
            .join(top, "restaurant_id", "left")
            .select("restaurant_id", "post_count", "engagement", "positive", "negative", "neutral",
                    F.coalesce("top_topics", F.array().cast("array<struct<topic:int,posts:bigint>>"))
                    .alias("top_topics")))


def restaurant_reputation_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean rating of every restaurant by month, from place details and the reviews topic."""
    return reviews.restaurant_reputation(
        read_table(spark, root, "restaurants"), reviews.place_reviews(read_table(spark, root, "place_responses")),
        reviews.topic_reviews(read_table(spark, root, "stream_records"))).select(
        "restaurant_id", "month", "place_reviews", "topic_reviews", "avg_rating")


def sentiment_from_stars_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Sentiment of every post by a model learned from star-rated reviews.

    ``out_path``, a new folder, gets the fitted ``model``, the ``examples`` and the ``accuracy`` on held-out reviews.
    """
    out = out_path or run_folder(spark, "star-sentiment")
    found = (reviews.place_reviews(read_table(spark, root, "place_responses")).select("text", "rating")
             .unionByName(reviews.topic_reviews(read_table(spark, root, "stream_records")).select("text", "rating")))
    star_sentiment.examples(found).write.parquet(f"{out}/examples")
    rows = spark.read.parquet(f"{out}/examples")
    model = star_sentiment.fit(rows.where("NOT held_out"))
    model.save(f"{out}/model")
    star_sentiment.accuracy(rows, model).write.parquet(f"{out}/accuracy")
    return star_sentiment.classify(_posts(spark, root), model).select("post_id", "label", "confidence")


def topic_discovery_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Topic of every post, as many as the posts hold; ``out_path``, a new folder, also gets each topic's ``words``."""
    out = out_path or run_folder(spark, "topics")
    posted = _posts(spark, root)
    topic_discovery.discover_topics(posted).write.parquet(f"{out}/posts")
    found = spark.read.parquet(f"{out}/posts")
    topics.topic_words(posted.withColumn("text", topic_discovery.without_links("text")), found.select("post_id", F.col("topic_id").alias("topic"))).write.parquet(f"{out}/words")
    return found

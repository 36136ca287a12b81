"""Collected social posts, flattened to one typed row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLATFORM = "twitter"


def posts_ingest(raw_posts: DataFrame) -> DataFrame:
    """Keep the latest collection of each post (``max_by`` inside a hash aggregate)."""
    fields = F.struct(F.col("date"), F.col("rawContent").alias("text"), F.col("user.username").alias("username"),
                      F.col("likeCount").alias("likes"), F.col("retweetCount").alias("retweets"))
    latest = raw_posts.groupBy("post_id").agg(F.max_by(fields, F.col("collected_at")).alias("p"))
    return latest.select("post_id", "p.date", "p.text", "p.username", F.lit(PLATFORM).alias("platform"),
                         "p.likes", "p.retweets")

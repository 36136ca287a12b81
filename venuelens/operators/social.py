"""Social listening: mention search, engagement, sentiment, emotions and topics.

Mention search is a containment join. Posts are never paired with every
name: each name is blocked on its first two tokens (or its only token), each
post emits its distinct tokens and adjacent token pairs, and only posts that
share the key are tested with the whole-word phrase expression. A phrase that
occurs on word boundaries always appears as consecutive tokens, so the
blocking loses no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.ranking import top_k
from venuelens.functions.text import contains_phrase, phrase_key, text_keys, tokens
from venuelens.sources.tables import DEFAULT_AS_OF, ts_lit

# Sentiment word weights of the default lexical classifier (label, word).
SENTIMENT_WORDS = {
    "positive": ["great", "good", "delicious", "tasty", "perfect", "amazing", "excellent", "love", "loved",
                 "lovely", "best", "fresh", "friendly", "delighted", "fantastic", "wonderful", "nice", "recommend"],
    "negative": ["awful", "terrible", "bad", "rude", "slow", "overpriced", "bland", "cold", "worst", "dirty",
                 "disappointing", "horrible", "never", "meh", "poor", "stale", "furious", "sad"],
}
# Emotion words of the default lexical classifier (label, word).
EMOTION_WORDS = {
    "sadness": ["sad", "unhappy", "disappointed", "miserable", "lonely", "gloomy", "upset"],
    "joy": ["happy", "delighted", "glad", "cheerful", "pleased", "joy", "great", "perfect", "tasty", "delicious"],
    "love": ["love", "loved", "adore", "lovely", "romantic", "sweet"],
    "anger": ["angry", "furious", "rude", "annoyed", "outraged", "mad", "awful", "terrible"],
    "fear": ["scared", "afraid", "nervous", "worried", "anxious", "terrified"],
    "surprise": ["surprised", "shocked", "amazed", "astonished", "unexpected", "wow"],
}
# The confidence of an emotion that nothing in the text speaks for.
GUESS = 1 / len(EMOTION_WORDS)
SENTIMENT_LABELS = ("negative", "neutral", "positive")


def lexicon_frame(spark, words: dict[str, list[str]]) -> DataFrame:
    rows = [(w, label) for label, ws in words.items() for w in ws]
    return spark.createDataFrame(rows, "token string, label string")


def mention_search(posts: DataFrame, restaurants: DataFrame, days_back: int = 30, limit: int | None = 100,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per restaurant: the newest ``limit`` posts holding its name phrase since the window start.

    Without a limit all of them, unranked (rank is null).
    """
    hi = ts_lit(as_of)
    lo = F.to_timestamp(F.date_sub(F.to_date(hi), days_back))
    p = posts.where(F.col("date").between(lo, hi)).withColumn("lower_text", F.lower("text"))
    post_keys = p.select("post_id", F.explode(text_keys("lower_text")).alias("key"))
    names = (restaurants.where(F.length(F.trim("name")) > 0)
             .select("restaurant_id", F.lower(F.trim("name")).alias("phrase")))
    names = names.withColumn("key", phrase_key("phrase")).where(F.col("key").isNotNull())
    # Restaurants sharing a phrase are matched once per phrase, then fanned out.
    phrases = names.select("phrase", "key").distinct()
    cand = phrases.join(post_keys, "key").select("phrase", "post_id")
    hits = (cand.join(p.select("post_id", "lower_text"), "post_id")
            .where(contains_phrase(F.col("lower_text"), F.col("phrase"))).select("phrase", "post_id"))
    matched = hits.join(names.select("restaurant_id", "phrase"), "phrase").join(
        p.select("post_id", "date", "text", "username", "likes", "retweets"), "post_id")
    if limit is None:
        ranked = matched.withColumn("rank", F.lit(None).cast("int"))
    else:
        ranked = top_k(matched, ["restaurant_id"], [F.col("date").desc(), F.col("post_id").desc()], limit)
    return ranked.select("restaurant_id", F.col("rank").cast("int"), "post_id", "date", "text", "username",
                         "likes", "retweets")


def social_engagement(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum(F.coalesce(F.col("likes"), F.lit(0)) + F.coalesce(F.col("retweets"), F.lit(0))).cast("long")
        .alias("engagement"))


def _top(vote: dict[str, Column]) -> Column:
    """The label with the most votes, the first of equals, and its share after a softmax (label, p)."""
    most = F.greatest(*vote.values())
    exps = {lab: F.exp(vote[lab] - most) for lab in vote}
    denom = None
    for e in exps.values():
        denom = e if denom is None else denom + e
    structs = [F.struct((exps[lab] / denom).alias("p"), F.lit(-i).alias("o"), F.lit(lab).alias("label"))
               for i, lab in enumerate(vote)]
    return F.greatest(*structs)


def lexical_classify(texts: DataFrame, key_cols: list[str], lexicon: DataFrame, labels: list[str],
                     fallback: str, text_col: str = "text", fallback_confidence: float = 1.0) -> DataFrame:
    """Top label and confidence per text from word matches against a small lexicon.

    Each matching token adds one vote to its label; confidence is the winning
    label's share after a softmax over the label votes (a neutral logit of
    0.5 included when ``fallback`` is neutral). Texts with no matching token
    get ``fallback`` with ``fallback_confidence``.
    The lexicon is a fixed small table and is broadcast.
    """
    toks = texts.select(*key_cols, F.explode(tokens(text_col)).alias("token"))
    votes = toks.join(F.broadcast(lexicon), "token").groupBy(*key_cols, "label").agg(
        F.count(F.lit(1)).cast("double").alias("v"))
    per_text = votes.groupBy(*key_cols).agg(F.map_from_entries(F.collect_list(F.struct("label", "v"))).alias("m"))
    vote = {lab: F.coalesce(F.col("m")[lab], F.lit(0.0)) for lab in labels}
    best = _top(vote)
    scored = per_text.select(*key_cols, best["label"].alias("label"), best["p"].alias("confidence"))
    out = texts.select(*key_cols).join(scored, key_cols, "left")
    return out.select(*key_cols, F.coalesce(F.col("label"), F.lit(fallback)).alias("label"),
                      F.coalesce("confidence", F.lit(fallback_confidence)).alias("confidence"))


def sentiment_classify(spark, posts: DataFrame, key_cols=("post_id",), text_col: str = "text") -> DataFrame:
    lex = lexicon_frame(spark, SENTIMENT_WORDS)
    r = lexical_classify(posts, list(key_cols), lex, ["negative", "positive", "neutral"], "neutral", text_col)
    return r.withColumnRenamed("label", "sentiment")


def emotion_leanings(texts: DataFrame, text_col: str = "text", doubt: float = 2.0) -> DataFrame:
    """For every word beside emotion words in ``texts``: by emotion, the log of how much likelier the word makes it.

    ``doubt`` is the number of texts without any leaning that is added to each word.
    """
    words = F.array_distinct(tokens(text_col))
    known = F.array(*[F.lit(w) for ws in EMOTION_WORDS.values() for w in ws])
    has = {lab: F.arrays_overlap("words", F.array(*map(F.lit, ws))).cast("long") for lab, ws in EMOTION_WORDS.items()}
    beside = (texts.select(words.alias("words")).where(F.arrays_overlap("words", known))
              .select(F.explode(F.array_except("words", known)).alias("token"), *[c.alias(lab) for lab, c in has.items()]))
    counts = beside.groupBy("token").agg(*[F.sum(lab).alias(lab) for lab in has])
    totals = counts.agg(*[(F.coalesce(F.sum(lab), F.lit(0)) + 1).alias(f"all_{lab}") for lab in has])
    every, here = sum(F.col(f"all_{lab}") for lab in has), sum(F.col(lab) for lab in has)
    usual = {lab: F.col(f"all_{lab}") / every for lab in has}
    return counts.crossJoin(F.broadcast(totals)).select("token", *[
        F.log((F.col(lab) + doubt * usual[lab]) / (here + doubt) / usual[lab]).alias(lab) for lab in has])


def emotion_classify(spark, texts: DataFrame, key_cols, text_col: str = "text", feedback: DataFrame | None = None) -> DataFrame:
    """Top emotion per text, by its emotion words, or else by the company its other words keep in ``feedback``.

    ``feedback`` has the same text column and defaults to ``texts``. A text whose
    words say nothing gets joy, as a guess among all: its confidence is GUESS.
    """
    keys = list(key_cols)
    lex = lexicon_frame(spark, EMOTION_WORDS)
    r = lexical_classify(texts, keys, lex, list(EMOTION_WORDS), "joy", text_col, GUESS)
    known = F.array(*[F.lit(w) for ws in EMOTION_WORDS.values() for w in ws])
    plain = (texts.select(*keys, F.array_distinct(tokens(text_col)).alias("words"))
             .where(~F.arrays_overlap("words", known)).select(*keys, F.explode("words").alias("token")))
    sums = (plain.join(emotion_leanings(texts if feedback is None else feedback, text_col), "token")
            .groupBy(*keys).agg(*[F.sum(lab).alias(f"_{lab}") for lab in EMOTION_WORDS]))
    best = _top({lab: F.col(f"_{lab}") for lab in EMOTION_WORDS})
    learned = (sums.select(*keys, best["label"].alias("_label"), best["p"].alias("_p")).where(F.col("_p") > GUESS + 1e-9))
    return r.join(learned, keys, "left").select(*keys, F.coalesce("_label", "label").alias("emotion"),
                                                F.coalesce("_p", "confidence").alias("confidence"))


def sentiment_distribution(mentions: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Counts of positive, negative and neutral mentioning posts; all three are always present."""
    s = mentions.select("restaurant_id", "post_id").join(sentiments.select("post_id", "sentiment"), "post_id")
    low = F.lower("sentiment")
    return s.groupBy("restaurant_id").agg(
        F.count_if(low == "positive").alias("positive"),
        F.count_if(low == "negative").alias("negative"),
        F.count_if(low == "neutral").alias("neutral"))


def trending_topics(mentions: DataFrame, assignments: DataFrame, k: int = 5) -> DataFrame:
    """Per restaurant: the ``k`` largest topics of its mentioning posts, outlier topic -1 excluded."""
    t = mentions.select("restaurant_id", "post_id").join(assignments.select("post_id", "topic"), "post_id")
    counts = t.where(F.col("topic") != -1).groupBy("restaurant_id", "topic").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k(counts, ["restaurant_id"], [F.col("posts").desc(), F.col("topic").asc()], k)
    return ranked.select("restaurant_id", F.col("rank").cast("int"), "topic", "posts")


def review_digest_text(mentions: DataFrame) -> DataFrame:
    """Per restaurant: its mentioning posts joined by newlines in rank order.

    Mentions are capped per restaurant by the search limit, so each list is bounded.
    """
    return mentions.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "text"))), lambda x: x["text"]),
                     "\n").alias("reviews_text"))


def name_phrase(c: Column) -> Column:
    return F.lower(F.trim(c))

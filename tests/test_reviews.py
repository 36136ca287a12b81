"""Star-rated reviews: monthly ratings and the sentiment learned from them. All reviews here are made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from venuelens.operators import reviews, star_sentiment

RESPONSES = "response_id long, endpoint string, site_id long, place_id string, fetched_at timestamp, http_status int, body string"
RECORDS = "topic string, bus_partition int, bus_offset long, bus_timestamp timestamp, value string"
NOW = dt.datetime(2025, 6, 1)
MARCH_END, APRIL = 1743465599, 1743465600  # the last second of March 2025 in UTC, and the next


def details(n, place, *found, http=200, tail=""):
    body = json.dumps({"status": "OK", "result": {"name": "x", "reviews": list(found)}}) + tail
    return (n, "details", None, place, NOW, http, body)


def review(rating, time, text="fine", author="a"):
    return {"author_name": author, "rating": rating, "text": text, "time": time}


def sent(n, **value):
    return ("restaurant_reviews", 0, n, NOW, json.dumps(value))


def test_monthly_ratings_of_both_kinds(spark):
    responses = spark.createDataFrame([
        details(1, "p1", review(4, MARCH_END), review(2, APRIL)),
        details(2, "p1", review(4, MARCH_END), review(5, MARCH_END, author="b"), None),  # the first one fetched again
        details(3, "p1", review(None, APRIL), review(1, None), review(1, 10 ** 17), review("NaN", APRIL)),
        details(4, "p1", review(1, APRIL), http=500), details(5, "p1", review(1, APRIL), tail="]"), details(6, "P1", review(1, APRIL)),
    ], RESPONSES)
    one = dict(restaurant_name="Cafe", review_text="good", rating="3", timestamp="2025-04-30T23:59:59Z")
    topic = spark.createDataFrame([
        sent(1, **one), sent(1, **one), sent(2, **one), sent(3, **one | {"restaurant_name": "cafe"}), sent(4, **one | {"review_text": None}),
        sent(5, **one | {"rating": "great"}), sent(6, **one | {"timestamp": "soon"}), ("restaurant_reviews", 0, 7, NOW, "{broken")], RECORDS)
    restaurants = spark.createDataFrame([(1, "Cafe", "p1"), (2, "Cafe", "p2"), (3, "Bar", "p3"), (4, None, "p1")],
                                        "restaurant_id long, name string, place_id string")
    got = reviews.restaurant_reputation(restaurants, reviews.place_reviews(responses), reviews.topic_reviews(topic))
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert {(r.restaurant_id, r.month): (r.place_reviews, r.topic_reviews, r.avg_rating) for r in got.collect()} == {
        (1, march): (2, 0, 4.5), (1, april): (1, 2, 8 / 3), (2, april): (0, 2, 3.0), (4, march): (2, 0, 4.5), (4, april): (1, 0, 2.0)}


def test_sentiment_follows_the_word_that_decides_the_stars(spark):
    rng = random.Random(3)
    opinions = {f"opinion{i}": (1.0, 3.0, 5.0)[i % 3] for i in range(30)}
    rows = []
    for _ in range(3000):
        word = rng.choice(list(opinions))
        text = [word, *(f"word{rng.randrange(400)}" for _ in range(9))]
        rng.shuffle(text)
        rows.append((" ".join(text), opinions[word]))
    odd = [(None, 1.0), ("unrated", None), ("unrated", float("nan"))]
    found = star_sentiment.examples(spark.createDataFrame(rows + odd + rows[:50], "text string, rating double")).cache()
    assert found.agg(F.sum("reviews")).first()[0] == 3050
    model = star_sentiment.fit(found.where("NOT held_out"))
    right = {r.method: r.accuracy for r in star_sentiment.accuracy(found, model).collect()}
    assert right["learned"] >= 0.9 > 0.5 > max(right["word_lists"], right["commonest"])
    posts = spark.createDataFrame([(1, "so opinion0"), (2, "so opinion2"), (3, None), (4, ""), (5, "so opinion0")], "post_id long, text string")
    got = {r.post_id: (r.label, r.confidence) for r in star_sentiment.classify(posts, model).collect()}
    assert got[1][0] == "negative" and got[2][0] == "positive" and got[1] == got[5] and got[3] == got[4]
    assert all(1 / 3 <= chance <= 1 for _, chance in got.values())


def test_no_reviews_give_even_chances(spark):
    none = star_sentiment.examples(spark.createDataFrame([], "text string, rating double"))
    got = star_sentiment.classify(spark.createDataFrame([("good",)], "text string"), star_sentiment.fit(none)).first()
    assert abs(got.confidence - 1 / 3) < 1e-6

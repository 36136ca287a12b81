"""Social text operators: lexical classifiers, topics and digests."""

from pyspark.sql import functions as F

from venuelens.operators import generate, social, topics


def test_sentiment_labels_and_fallback(spark):
    # Made-up posts for the test.
    rows = [(1, "The pasta was delicious and the staff friendly"), (2, "Awful service, cold food"),
            (3, "Opened at noon"), (4, None)]
    df = spark.createDataFrame(rows, "post_id long, text string")
    got = {r.post_id: r for r in social.sentiment_classify(spark, df).collect()}
    assert got[1].sentiment == "positive" and got[2].sentiment == "negative"
    assert (got[3].sentiment, got[3].confidence) == ("neutral", 1.0) and got[4].sentiment == "neutral"
    assert all(0 < r.confidence <= 1 for r in got.values())


def test_emotion_labels(spark):
    rows = [(1, "felt furious about the wait"), (2, "so happy and delighted"), (3, "nothing to say")]
    df = spark.createDataFrame(rows, "k long, text string")
    got = {r.k: r.emotion for r in social.emotion_classify(spark, df, ["k"]).collect()}
    assert got == {1: "anger", 2: "joy", 3: "joy"}  # without emotion words, the default guess


def test_emotion_from_the_company_of_other_words(spark):
    rows = [(i, f"{mood} {thing} today") for i, (mood, thing) in enumerate(
        [("furious about the", "waiter"), ("rude", "waiter"), ("awful", "waiter"), ("happy with the", "terrace"), ("delicious", "terrace")] * 4)]
    df = spark.createDataFrame([*rows, (100, "the waiter ignored us"), (101, "back on that terrace"), (102, "zzz")], "k long, text string")
    got = {r.k: r for r in social.emotion_classify(spark, df, ["k"]).collect()}
    assert len(got) == 23 and (got[100].emotion, got[101].emotion) == ("anger", "joy")
    assert min(got[100].confidence, got[101].confidence) > social.GUESS + 0.01 and got[102].confidence == social.GUESS


def test_sentiment_distribution_always_has_three_counts(spark):
    m = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "restaurant_id long, post_id long")
    s = spark.createDataFrame([(10, "Positive"), (11, "neutral"), (12, "negative")], "post_id long, sentiment string")
    got = {r.restaurant_id: (r.positive, r.negative, r.neutral) for r in social.sentiment_distribution(m, s).collect()}
    assert got == {1: (1, 0, 1), 2: (0, 1, 0)}


def test_topics_recover_planted_vocabularies(spark):
    # Made-up posts drawn from three planted vocabularies.
    vocab = [["pizza", "crust", "oven", "mozzarella"], ["coffee", "latte", "espresso", "barista"],
             ["delivery", "driver", "courier", "parcel"]]
    rows = []
    for i in range(180):
        words = vocab[i % 3]
        rows.append((i, f"{words[i % 4]} {words[(i + 1) % 4]} {words[(i + 2) % 4]}"))
    df = spark.createDataFrame(rows, "post_id long, text string")
    assign = topics.assign_topics(df, k=3, outlier_spread=9.0)
    got = {r.post_id: r.topic for r in assign.collect()}
    for v in range(3):
        labels = {got[i] for i in range(v, 180, 3)}
        assert len(labels) == 1
    assert len(set(got.values())) == 3
    words = topics.topic_words(df, assign).collect()
    for r in words:
        top = {w.word for w in r.words[:4]}
        assert any(top == set(v) for v in vocab)


def test_generate_records_model_failures(spark):
    df = spark.createDataFrame([(1, "ok"), (2, "boom")], "k long, p string")

    def model(prompts):
        if any("boom" in p for p in prompts):
            if len(prompts) > 1:
                raise RuntimeError("batch failed")
            raise ValueError("bad prompt")
        return [p.upper() for p in prompts]

    got = {r.k: r for r in generate.generate(df, F.col("p"), ["k"], model).collect()}
    assert got[1].text == "OK" and got[1].error is None
    assert got[2].text is None and "bad prompt" in got[2].error

"""Scheduled batch jobs: the daily sales and analytics runs, the social run,
the social graph and generic text generation. Each publishes its result sets
per run date under an output folder and returns its main result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import forecast, generate, market, migration, publish, redemption, sales, social, spatial
from venuelens.plans import social as social_jobs
from venuelens.session import run_folder
from venuelens.sources.tables import DEFAULT_AS_OF, path_exists, pos_lines, read_table, read_written
from venuelens.streaming import records
from venuelens.streaming.jobs import geofence_offers


def _monitored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "restaurants").where(F.col("monitored")).select("restaurant_id", "name")


def monitored_pos_daily_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Top ten items of every monitored restaurant over the day before the run, published by run date.

    Hourly line counts go to a side table ``hourly`` in the same folder.
    """
    out = out_path or run_folder(spark, "monitored-pos")
    run_date = publish.run_date_of(as_of)
    lines = sales.pos_scan(read_table(spark, root, "transactions"), None, None, None, as_of, days=1)
    lines = lines.join(_monitored(spark, root).select("restaurant_id"), "restaurant_id", "left_semi")
    schema = publish.publish(sales.top_items(lines, 10), f"{out}/snapshot", run_date)
    publish.publish(sales.peak_hours(lines), f"{out}/hourly", run_date)
    snap = publish.read_published(spark, f"{out}/snapshot", schema, run_date)
    return snap.select("run_date", "restaurant_id", "rank", "menu_item", "orders", "revenue")


def monitored_hourly_load_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lines per UTC hour over the day before the run for every monitored restaurant, busiest first."""
    lines = sales.pos_scan(read_table(spark, root, "transactions"), None, None, None, as_of, days=1)
    lines = lines.join(_monitored(spark, root).select("restaurant_id"), "restaurant_id", "left_semi")
    return sales.peak_hours(lines).select(F.lit(publish.run_date_of(as_of)).alias("run_date"), "*")


def daily_analytics_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Per monitored restaurant: last-day sales, feedback emotions, 30-day migration and a 30-day forecast.

    Each result set is published by run date; the return value is the run's manifest.
    Feedback whose emotion is a mere guess is not counted.
    """
    out = out_path or run_folder(spark, "daily-analytics")
    run_date = publish.run_date_of(as_of)
    mon = _monitored(spark, root)
    tx = read_table(spark, root, "transactions")
    day = sales.pos_scan(tx, None, None, None, as_of, days=1).join(mon.select("restaurant_id"), "restaurant_id",
                                                                   "left_semi")
    recs = records.decode_reviews(records.distinct_records(read_table(spark, root, "stream_records"),
                                                           records.REVIEWS_TOPIC))
    fb = recs.where(F.col("valid") & F.col("review_text").isNotNull()).join(
        mon.select("restaurant_id", F.col("name").alias("restaurant_name")), "restaurant_name")
    emo = social.emotion_classify(spark, fb.select("bus_partition", "bus_offset", "restaurant_id",
                                                   F.col("review_text").alias("text")),
                                  ["bus_partition", "bus_offset", "restaurant_id"],
                                  feedback=recs.select(F.col("review_text").alias("text")))
    emotions = emo.where(F.col("confidence") > social.GUESS + 1e-9).groupBy("restaurant_id", "emotion").agg(F.count(F.lit(1)).alias("texts"))
    visits = read_table(spark, root, "visits")
    mig = migration.customer_migration(visits, 30, as_of, origin_ids=mon.select("restaurant_id"))
    daily = sales.daily_demand(pos_lines(tx.select(*sales.POS_COLUMNS)).join(
        mon.select("restaurant_id"), "restaurant_id", "left_semi"))
    fc = forecast.demand_forecast(forecast.event_regressor_join(daily, read_table(spark, root, "restaurants"), 30))
    sets = {"top_items": sales.top_items(day, 10), "peak_hours": sales.peak_hours(day), "emotions": emotions,
            "migration": mig.withColumnRenamed("origin_id", "restaurant_id"), "forecast": fc}
    paths = {}
    for name, df in sets.items():
        paths[name] = (f"{out}/{name}", publish.publish(df, f"{out}/{name}", run_date))
    return publish.manifest(spark, paths, run_date)


def results_publish_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Publish the daily sales result sets for a run date and return the manifest."""
    out = out_path or run_folder(spark, "results")
    run_date = publish.run_date_of(as_of)
    lines = sales.pos_scan(read_table(spark, root, "transactions"), None, None, None, as_of)
    sets = {"pos_top_items": sales.top_items(lines, 10), "pos_peak_hours": sales.peak_hours(lines),
            "daily_demand": sales.daily_demand(pos_lines(read_table(spark, root, "transactions")))}
    paths = {}
    for name, df in sets.items():
        paths[name] = (f"{out}/{name}", publish.publish(df, f"{out}/{name}", run_date))
    return publish.manifest(spark, paths, run_date)


def offer_redemption_job(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: location offers made and redeemed, and the sales they led to.

    All offers are counted where they are made; only those of events that a sale follows are written out and
    compared with the lines.
    """
    updates, path = spatial.location_updates(read_table(spark, root, "activity")), run_folder(spark, "location-updates")
    updates.write.parquet(path)  # read several times below
    events, restaurants = read_written(spark, path, updates.schema), read_table(spark, root, "restaurants")
    lines = pos_lines(read_table(spark, root, "transactions").select(
        "receipt_id", "line_no", "restaurant_id", "customer_id", "quantity", "transaction_date", "total_amount"))
    offers = geofence_offers(redemption.followed_by_sales(events, lines), restaurants)
    return redemption.offer_redemption(offers, lines, spatial.geofence_reach(events, restaurants))


def social_graph_build_job(spark: SparkSession, root: str, store_path: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append new Restaurant, User and Post vertices and POSTED and ABOUT edges; return the elements added.

    Posts are those of the 30 days before ``as_of``.
    """
    store = store_path or run_folder(spark, "social-graph")
    restaurants = read_table(spark, root, "restaurants")
    m = social_jobs.mentions(spark, root, as_of=as_of).join(restaurants.select("restaurant_id", "name"), "restaurant_id")
    pid = F.col("post_id").cast("string")
    rest_v = restaurants.where(F.col("name").isNotNull()).select(F.lit("Restaurant").alias("element"),
                                                                 F.col("name").alias("id"))
    user_v = m.where(F.col("username").isNotNull()).select(F.lit("User").alias("element"), F.col("username").alias("id"))
    post_v = m.select(F.lit("Post").alias("element"), pid.alias("id"))
    vertices = rest_v.unionByName(user_v).unionByName(post_v).distinct().select(
        "element", "id", F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"))
    posted = m.where(F.col("username").isNotNull()).select(F.lit("POSTED").alias("element"),
                                                           F.col("username").alias("src"), pid.alias("dst"))
    about = m.select(F.lit("ABOUT").alias("element"), pid.alias("src"), F.col("name").alias("dst"))
    edges = posted.unionByName(about).distinct().select("element", F.concat_ws("|", "src", "dst").alias("id"), "src",
                                                        "dst")
    elements = vertices.unionByName(edges)
    if path_exists(spark, store):
        stored = spark.read.schema(elements.schema).parquet(store).select("element", "id")
        elements = elements.join(stored, ["element", "id"], "left_anti")
    batch = run_folder(spark, "social-graph-batch")
    elements.write.parquet(batch)
    added = read_written(spark, batch, elements.schema)
    added.write.mode("append").parquet(store)
    return added


def social_batch_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_path: str | None = None,
                     model=None) -> DataFrame:
    """Twelve-hourly run per monitored restaurant: posts since yesterday, sentiment, topics, a summary and the graph.

    Counts, sentiment and topics cover all posts; the summary is written from the newest 100. The
    social graph is kept beside the report.
    """
    out = out_path or run_folder(spark, "social-batch")
    run_date = publish.run_date_of(as_of)
    mon = _monitored(spark, root)
    m = social.mention_search(social_jobs._posts(spark, root), mon, 1, None, as_of)
    texts, assignments = social_jobs.written_topics(spark, m)
    dist = social.sentiment_distribution(m, social.sentiment_classify(spark, texts))
    top = social.trending_topics(m, assignments).groupBy("restaurant_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "topic", "posts"))).alias("topics"))
    newest = social.mention_search(social_jobs._posts(spark, root), mon, 1, 100, as_of)
    digest = social.review_digest_text(newest).drop("post_count").join(mon, "restaurant_id")
    summ = generate.generate(digest, generate.digest_prompt(F.col("name"), F.col("reviews_text")),
                             ["restaurant_id"], model, text_col="summary")
    report = (summ.join(dist, "restaurant_id", "left").join(social.social_engagement(m), "restaurant_id", "left")
              .join(top, "restaurant_id", "left")
              .select("restaurant_id", "post_count", "engagement", "positive", "negative", "neutral", "topics", "summary",
                      "error"))
    social_graph_build_job(spark, root, f"{out}/graph", as_of)
    path = f"{out}/report/run_time={publish.run_time_of(as_of):%H-%M}"  # a day's runs stand side by side
    schema = publish.publish(report, path, run_date)
    return publish.read_published(spark, path, schema, run_date)


def batch_generate_job(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Model text for every site's market summary and every chatbot message, failures kept as errors."""
    sites = read_table(spark, root, "sites")
    summary = market.competition_summary(market.site_members(sites, read_table(spark, root, "restaurants")))
    site_rows = summary.join(sites.select("site_id", "name"), "site_id").select(
        F.lit("market").alias("kind"), F.col("site_id").alias("key"),
        generate.market_prompt(F.col("name"), F.col("total_restaurants"), F.col("avg_rating"),
                               F.col("high_rated")).alias("prompt_text"))
    reqs = read_table(spark, root, "api_requests")
    offers = spatial.nearest_offer(reqs, read_table(spark, root, "restaurants"))
    msgs = reqs.where((F.col("route") == "/engagement/bot/message") & F.col("message").isNotNull()).select(
        "request_id", F.col("message.message").alias("text")).join(offers, "request_id")
    msg_rows = msgs.select(F.lit("message").alias("kind"), F.col("request_id").alias("key"), F.format_string(
        "Reply to a customer message.\n%s\nNearby offer: %s", F.coalesce("text", F.lit("")),
        F.coalesce(F.format_string("%d%% off", F.col("discount_pct")), F.lit("none"))).alias("prompt_text"))
    rows = site_rows.unionByName(msg_rows)
    return generate.generate(rows, F.col("prompt_text"), ["kind", "key"], model)

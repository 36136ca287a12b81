"""Hexagonal cells, density clusters and pricing jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.hexgrid import price_band
from venuelens.operators import cells, dbscan, pricing
from venuelens.session import run_folder, shared_dir
from venuelens.sources.tables import read_table, table_path


def geo_cell_index_job(spark: SparkSession, root: str) -> DataFrame:
    return cells.geo_cell_index(read_table(spark, root, "restaurants"))


def cell_price_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return cells.cell_price_zones(read_table(spark, root, "restaurants"))


def cell_ring_competition_job(spark: SparkSession, root: str) -> DataFrame:
    return cells.cell_ring_competition(read_table(spark, root, "sites"), read_table(spark, root, "restaurants"))


def geo_dbscan_job(spark: SparkSession, root: str, eps_km: float = 0.5, min_samples: int = 5) -> DataFrame:
    return dbscan.geo_dbscan(read_table(spark, root, "restaurants"), eps_km, min_samples)


def cluster_summary_job(spark: SparkSession, root: str) -> DataFrame:
    restaurants = read_table(spark, root, "restaurants")
    return dbscan.cluster_summary(dbscan.geo_dbscan(restaurants), restaurants)


def dynamic_price_job(spark: SparkSession, root: str) -> DataFrame:
    return pricing.dynamic_price(read_table(spark, root, "api_requests"))


def fit_and_store_price_model(spark: SparkSession, root: str, model_path: str | None = None) -> str:
    """Fit the forest on ``pricing_training`` and store it; returns the model folder."""
    model = pricing.train_price_model(read_table(spark, root, "pricing_training"))
    return pricing.save_model(model, model_path or run_folder(spark, "price-model"))


def _table_signature(spark: SparkSession, path: str) -> str:
    """Path, size, file count and modification time of a stored table, as a short hash."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    stamp = fs.getFileStatus(p).getModificationTime()
    text = f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{summary.getFileCount()}|{stamp}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def stored_price_model(spark: SparkSession, root: str) -> str:
    """The stored forest for this training table, fitted once and reused while the table is unchanged."""
    path = f"{shared_dir(spark).rstrip('/')}/price-model-{_table_signature(spark, table_path(root, 'pricing_training'))}"
    try:
        pricing.load_model(path)
        return path
    except Exception:
        return fit_and_store_price_model(spark, root, path)


def price_model_train_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit (once per training table) and store the forest; one row per tree with its size and location."""
    path = model_path or stored_price_model(spark, root)
    if model_path:
        fit_and_store_price_model(spark, root, model_path)
    summary = pricing.tree_summary(pricing.load_model(path))
    summary["model_path"] = path
    return spark.createDataFrame(summary).select(
        F.col("tree").cast("int"), F.col("nodes").cast("int"), F.col("depth").cast("int"), "model_path")


def price_predict_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every price-optimisation request with the stored forest (fitted first if absent)."""
    path = model_path or stored_price_model(spark, root)
    model = pricing.load_model(path)
    requests = pricing.price_requests(read_table(spark, root, "api_requests"))
    return pricing.score_with_trees(spark, requests, model, ["request_id"])


def cell_price_surface_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predicted price and colour band for every cell of each site's ring.

    Per-cell features: customer_count and avg_income are the means of the
    training observations of the cell's restaurants, competition_density is
    the cell's restaurant count; peak_hour and weekend are off. A cell with no
    restaurant scores with zero features.
    """
    restaurants = read_table(spark, root, "restaurants")
    training = read_table(spark, root, "pricing_training")
    path = model_path or stored_price_model(spark, root)
    model = pricing.load_model(path)
    per_rest = training.groupBy("restaurant_id").agg(F.avg("customer_count").alias("cc"),
                                                     F.avg("avg_income").alias("inc"))
    rc = cells.with_cell(restaurants.select("restaurant_id", "lat", "lng")).join(per_rest, "restaurant_id", "left")
    per_cell = rc.groupBy(F.col("q").alias("cq"), F.col("r").alias("cr")).agg(
        F.avg("cc").alias("customer_count"), F.count(F.lit(1)).cast("double").alias("competition_density"),
        F.avg("inc").alias("avg_income"))
    rings = cells.site_rings(read_table(spark, root, "sites")).select("site_id", "cq", "cr")
    # Rings overlap, and each cell is scored once.
    wanted = rings.select("cq", "cr").distinct().join(per_cell, ["cq", "cr"], "left").select(
        "cq", "cr", "customer_count", "competition_density", "avg_income",
        F.lit(False).alias("peak_hour"), F.lit(False).alias("weekend"))
    scored = rings.join(pricing.score_with_trees(spark, wanted, model, ["cq", "cr"]), ["cq", "cr"])
    return scored.select("site_id", F.col("cq").alias("q"), F.col("cr").alias("r"), "predicted_price",
                         "price_p5", "price_p95", price_band(F.col("predicted_price"),
                                                             cells.PREDICTED_BOUNDS).alias("band"))

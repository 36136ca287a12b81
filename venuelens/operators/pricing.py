"""Pricing: the rule-based dynamic price and the random-forest price model.

The forest is fitted with MLlib. Scoring needs every tree's prediction (for
the percentile band and spread), which MLlib does not expose as one column,
so the fitted trees are read once into flat node arrays (their size is set by
the number of trees and the depth limit, never by the data) and evaluated
over Arrow batches in ``mapInPandas``.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_FEATURES = ["customer_count", "competition_density", "avg_income", "peak_hour", "weekend"]
NUM_TREES = 100
SEED = 42
MAX_DEPTH = 10


def dynamic_price(requests: DataFrame) -> DataFrame:
    """Rule price: base * demand * time * weekend * event, rounded half-even to 0.50, minus 0.01.

    A null demand gives a null factor (``least`` would otherwise pick 2.0),
    and a null event list counts as no events.
    """
    p = F.col("pricing")
    demand = p["current_demand"]
    demand_factor = F.when(demand.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(demand.cast("double") / F.lit(50.0), F.lit(2.0)))
    time_factor = F.when(p["time_of_day"].between(17, 21), F.lit(1.2)).otherwise(F.lit(1.0))
    weekend_factor = F.when(p["day_of_week"] >= 5, F.lit(1.1)).otherwise(F.lit(1.0))
    event_factor = F.when(F.coalesce(F.size(p["special_events"]), F.lit(0)) > 0, F.lit(1.2)).otherwise(F.lit(1.0))
    x = p["base_price"] * F.col("demand_factor") * F.col("time_factor") * F.col("weekend_factor") * F.col("event_factor")
    return (requests.where((F.col("route") == "/engagement/pricing/dynamic") & p.isNotNull())
            .select("request_id", "pricing", demand_factor.alias("demand_factor"), time_factor.alias("time_factor"),
                    weekend_factor.alias("weekend_factor"), event_factor.alias("event_factor"))
            .select("request_id", "demand_factor", "time_factor", "weekend_factor", "event_factor",
                    (F.bround(F.lit(2.0) * x, 0) / F.lit(2.0) - F.lit(0.01)).alias("price")))


def train_price_model(training: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED,
                      max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit the forest on labelled rows; every split considers all five features."""
    rows = training.where(F.col("price").isNotNull() & ~F.isnan("price")).select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PRICE_FEATURES],
        F.col("price").cast("double").alias("price"))
    assembler = VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="price", numTrees=num_trees, seed=seed,
                                   featureSubsetStrategy="all", maxDepth=max_depth, maxMemoryInMB=1024)
    return Pipeline(stages=[assembler, forest]).fit(rows)


_SPLIT = re.compile(r"^\s*If \(feature (\d+) <= (\S+)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: (\S+)\s*$")
_ELSE = re.compile(r"^\s*Else ")


def _parse_tree(debug: str) -> tuple[list[int], list[float], list[int], list[int], list[float]]:
    """Flatten one tree's debug text into node arrays (feature, threshold, left, right, value)."""
    feature, threshold, left, right, value = [], [], [], [], []
    lines = [ln for ln in debug.splitlines()[1:] if ln.strip()]
    pos = 0

    def node() -> int:
        nonlocal pos
        i = len(feature)
        feature.append(-1); threshold.append(0.0); left.append(-1); right.append(-1); value.append(0.0)
        ln = lines[pos]; pos += 1
        m = _LEAF.match(ln)
        if m:
            value[i] = float(m.group(1))
            return i
        m = _SPLIT.match(ln)
        if not m:
            raise ValueError(f"unexpected tree line: {ln!r}")
        feature[i], threshold[i] = int(m.group(1)), float(m.group(2))
        left[i] = node()
        if not _ELSE.match(lines[pos]):
            raise ValueError(f"expected Else, got {lines[pos]!r}")
        pos += 1
        right[i] = node()
        return i

    node()
    return feature, threshold, left, right, value


def tree_arrays(model: PipelineModel) -> list[tuple[np.ndarray, ...]]:
    """Flat node arrays of every tree, computed once per loaded model."""
    if (known := getattr(model, "_tree_arrays", None)) is not None:
        return known
    forest = model.stages[-1]
    out = []
    for tree in forest.trees:
        f, t, lft, rgt, v = _parse_tree(tree.toDebugString)
        out.append((np.array(f), np.array(t), np.array(lft), np.array(rgt), np.array(v)))
    model._tree_arrays = out
    return out


def _evaluate(trees, x: np.ndarray) -> np.ndarray:
    """Per-tree predictions, shape (rows, trees)."""
    preds = np.empty((x.shape[0], len(trees)))
    rows = np.arange(x.shape[0])
    for j, (f, t, lft, rgt, v) in enumerate(trees):
        idx = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            inner = lft[idx] >= 0
            if not inner.any():
                break
            go_left = x[rows, np.maximum(f[idx], 0)] <= t[idx]
            idx = np.where(inner, np.where(go_left, lft[idx], rgt[idx]), idx)
        preds[:, j] = v[idx]
    return preds


SCORE_FIELDS = [("predicted_price", T.DoubleType()), ("price_p5", T.DoubleType()),
                ("price_p95", T.DoubleType()), ("price_stddev", T.DoubleType())]


def score_with_trees(spark: SparkSession, df: DataFrame, model: PipelineModel, key_cols: list[str]) -> DataFrame:
    """Forest mean, 5th/95th percentiles (linear) and population spread of the tree predictions."""
    trees = spark.sparkContext.broadcast(tree_arrays(model))
    feats = df.select(*key_cols, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PRICE_FEATURES])
    key_fields = [f for f in feats.schema.fields if f.name in key_cols]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in SCORE_FIELDS])

    def score(batches):
        tr = trees.value
        for pdf in batches:
            x = pdf[PRICE_FEATURES].to_numpy(dtype=float)
            p = _evaluate(tr, x)
            out = pdf[key_cols].copy()
            out["predicted_price"] = p.mean(axis=1)
            out["price_p5"] = np.percentile(p, 5, axis=1)
            out["price_p95"] = np.percentile(p, 95, axis=1)
            out["price_stddev"] = p.std(axis=1)
            yield out

    return feats.mapInPandas(score, schema)


def price_requests(api_requests: DataFrame) -> DataFrame:
    r = api_requests.where((F.col("route") == "/engagement/pricing/optimize") & F.col("price_features").isNotNull())
    return r.select("request_id", *[F.col(f"price_features.{c}").alias(c) for c in PRICE_FEATURES])


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    _LOADED.pop(path, None)
    return path


_LOADED: dict[str, PipelineModel] = {}


def load_model(path: str) -> PipelineModel:
    """Load a stored forest; one already loaded in this process is reused until it is saved anew."""
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]


def tree_summary(model: PipelineModel) -> pd.DataFrame:
    forest = model.stages[-1]
    return pd.DataFrame({"tree": range(len(forest.trees)),
                         "nodes": [t.numNodes for t in forest.trees],
                         "depth": [t.depth for t in forest.trees]})

"""Menu items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def menu_pairs(lines: DataFrame) -> DataFrame:
    """Per restaurant and pair of items with a shared receipt: how many receipts hold both, and the lift over chance.

    Receipts with the same items are counted together first, so pairs are formed
    once per different basket. A basket is at most as long as the menu.
    """
    baskets = (lines.groupBy("restaurant_id", "receipt_id").agg(F.sort_array(F.collect_set("menu_item")).alias("items"))
               .groupBy("restaurant_id", "items").agg(F.count("*").alias("n")))
    everything = baskets.groupBy("restaurant_id").agg(F.sum("n").alias("all_receipts"))
    single = baskets.select("restaurant_id", F.explode("items").alias("item"), "n").groupBy("restaurant_id", "item").agg(F.sum("n").alias("n"))
    later = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")),
                                                          lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    both = (baskets.select("restaurant_id", "n", F.inline(F.flatten(later)))
            .groupBy("restaurant_id", "item_a", "item_b").agg(F.sum("n").alias("receipts")))
    return (both.join(single.select("restaurant_id", F.col("item").alias("item_a"), F.col("n").alias("receipts_a")), ["restaurant_id", "item_a"])
            .join(single.select("restaurant_id", F.col("item").alias("item_b"), F.col("n").alias("receipts_b")), ["restaurant_id", "item_b"])
            .join(everything, "restaurant_id")
            .select("restaurant_id", "item_a", "item_b", "receipts", "receipts_a", "receipts_b",
                    (F.col("receipts") * F.col("all_receipts") / (F.col("receipts_a") * F.col("receipts_b"))).alias("lift")))

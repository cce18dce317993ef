"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.star import Star, fact_lines
from salesmart.sources.store import checkpoint_root

ORDER = 0  # stands for the order itself among the product numbers of its basket


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of product names bought in one order, with support, both confidences and lift.

    An order buys a name when one of its lines has a positive quantity; returns don't count. Products that share a
    name are one. Each order becomes its short list of distinct products, which an order of a million lines
    doesn't lengthen. Pairs are made and counted within the task that holds the order, so only counts
    per pair are shuffled. The order is on its own list, so one count gives the orders of
    a pair, of each product and in all.
    """
    names = star.dim_product.groupBy("product_name").agg(F.min("product_key").alias("item"))
    items = star.dim_product.select("product_key", "product_name").join(
        star.small("dim_product", names), "product_name").select("product_key", "item")
    lines = fact_lines(star, measures=("sales_order_id", "product_key", "order_quantity")).where("order_quantity > 0")
    baskets = (lines.join(star.small("dim_product", items), "product_key").groupBy("sales_order_id")
               .agg(F.sort_array(F.collect_set("item")).alias("items"))
               .select(F.concat(F.array(F.lit(ORDER)), "items").alias("items")))
    counts = (baskets.select("items", F.posexplode("items").alias("place", "a"))
              .select("a", F.explode(F.slice("items", F.col("place") + 1, F.size("items"))).alias("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).cast("long").alias("n")))
    # a row per pair of the product catalogue at most, read three times below
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    alone = counts.where((F.col("a") == ORDER) & (F.col("b") != ORDER)).join(
        star.small("dim_product", names), F.col("b") == F.col("item")).select("item", "product_name", F.col("n").alias("orders"))
    every = counts.where((F.col("a") == ORDER) & (F.col("b") == ORDER)).select(F.max("n")).scalar()
    side = lambda name: star.small("dim_product", alone.select(
        F.col("item").alias(name), F.struct(F.col("product_name").alias("name"), "orders").alias(f"product_{name}")))
    pairs = (counts.where((F.col("a") != ORDER) & (F.col("a") != F.col("b"))).join(side("a"), "a").join(side("b"), "b")
             .select("n", F.least("product_a", "product_b").alias("a"), F.greatest("product_a", "product_b").alias("b")))
    share = lambda part, whole: part.cast("double") / whole.cast("double")
    n, a, b = F.col("n"), F.col("a.orders"), F.col("b.orders")
    return pairs.select(
        F.col("a.name").alias("product_a"), F.col("b.name").alias("product_b"), n.alias("orders_together"),
        a.alias("orders_a"), b.alias("orders_b"), share(n, every).alias("support"), share(n, a).alias("confidence_a_to_b"),
        share(n, b).alias("confidence_b_to_a"), share(n * every, a * b).alias("lift"))

"""Products alike by the customers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.operators.analytics import top_k_per_group
from eventlane.session import materialize

# Products of one customer that are paired with each other in one step.
TOGETHER = 128


def common_customers(audience: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Pairs of products (a < b) that share customers, with their number `common`.

    audience: distinct (customer_id, product).  A customer's products are dealt into parts of about `together`,
    and each pair of parts is a row of its own, so a customer with very many products keeps many tasks busy.
    """
    n = audience.groupBy("customer_id").agg(F.ceil(F.count("*") / together).alias("parts"))
    parts = audience.join(n, "customer_id").groupBy("customer_id", "parts", F.pmod(F.xxhash64("product"), "parts").alias("part")) \
        .agg(F.collect_list("product").alias("products"))
    # Each part meets itself and all later ones.
    x = parts.select("customer_id", F.col("products").alias("left"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"),
                     F.col("part").alias("own"))
    met = x.join(parts.select("customer_id", "part", F.col("products").alias("right")), ["customer_id", "part"])
    pairs = met.select("left", "right", (F.col("own") == F.col("part")).alias("same")) \
        .select("right", "same", F.explode("left").alias("l")).select("same", "l", F.explode("right").alias("r"))
    return pairs.where("l < r OR (l > r AND NOT same)").groupBy(F.least("l", "r").alias("a"), F.greatest("l", "r").alias("b")) \
        .agg(F.count("*").alias("common"))


def similar_products(flat: DataFrame, k: int = 10) -> DataFrame:
    """For each product the k most alike: product, rank, similar_product, common_customers, similarity.

    Similarity is the share of customers of either product who touched both.  Ties go to the smaller product id.
    """
    audience = materialize(flat.where("customer_id IS NOT NULL AND product IS NOT NULL").select("customer_id", "product").distinct(), "audience")
    pairs = common_customers(audience)
    sizes = audience.groupBy("product").agg(F.count("*").alias("size"))
    both = pairs.join(sizes.select(F.col("product").alias("a"), F.col("size").alias("size_a")), "a") \
        .join(sizes.select(F.col("product").alias("b"), F.col("size").alias("size_b")), "b") \
        .select("a", "b", "common", (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("similarity"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("similar_product")),
                             F.struct(F.col("b").alias("product"), F.col("a").alias("similar_product"))))
    found = both.select(ends.alias("x"), F.col("common").alias("common_customers"), "similarity").select("x.*", "common_customers", "similarity")
    ranked = top_k_per_group(found, "product", "similar_product", [F.desc("similarity"), F.asc("similar_product")], k, buckets=8)
    return ranked.select("product", "rank", "similar_product", "common_customers", "similarity")

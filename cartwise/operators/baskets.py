"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.storage import staged

#: Products of a cart that one task pairs with all others of it; larger carts are split.
CART_BLOCK = 500
#: Products and pairs of products that one task handles, about.
PAIRS_PER_TASK = 500_000


def cart_products(cart_lines: DataFrame) -> DataFrame:
    """Each product of each cart once."""
    return cart_lines.filter(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull()).select("cart_id", "product_id").distinct()


def bought_together(cart_lines: DataFrame, k: int = 5, block: int = CART_BLOCK, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each product, the ``k`` others found in the most carts with it.

    ``lift`` compares carts with both to what two unrelated products would share. Pairs are
    counted where they arise, so that a product in many carts is one row per task before it
    is shuffled. There are as many tasks as the number of pairs asks for, so that the memory
    of one doesn't grow with the lines.
    """
    held = staged(cart_products(cart_lines), "cart-products")
    sizes = held.groupBy("cart_id").agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.count(F.lit(1)).alias("carts"), F.coalesce(F.sum(F.expr("n * (n + 1) div 2")), F.lit(0)).alias("pairs")).first()
    tasks = found["pairs"] // pairs_per_task + 1

    # Few carts have several blocks; written, they are seen to be few, and the products needn't be shuffled to find them.
    large = staged(sizes.filter(F.col("n") > block).select("cart_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "large-carts")
    dealt = held.join(large, "cart_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.hash("product_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = dealt.select("cart_id", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "product_id")
    # Each pair of blocks belongs to a slice of the carts, and each slice to one task, which pairs and counts it.
    # Several slices to a task even out.
    sliced = met.withColumn("slice", F.pmod(F.xxhash64("cart_id", "left", "right"), F.lit(16 * tasks))).repartition(tasks, "slice")
    of = lambda side: F.collect_list(F.when(F.col("block") == F.col(side), F.col("product_id")))
    blocks = sliced.groupBy("slice", "cart_id", "left", "right").agg(of("left").alias("firsts"), of("right").alias("seconds"))
    pairs = blocks.select("slice", "left", "right", "seconds", F.explode("firsts").alias("a")).select(
        "slice", "left", "right", "a", F.explode("seconds").alias("b")).filter((F.col("left") != F.col("right")) | (F.col("a") < F.col("b")))
    counts = pairs.groupBy("slice", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    together = counts.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.sum("n").alias("carts_together"))
    both = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id")) for x, y in ("ab", "ba")])
    order = Window.partitionBy("product_id").orderBy(F.desc("carts_together"), "companion_id")
    top = together.select(F.inline(both), "carts_together").repartition(tasks, "product_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_carts"))
    other = per_product.select(F.col("product_id").alias("companion_id"), F.col("product_carts").alias("companion_carts"))
    lift = F.col("carts_together") * F.lit(found["carts"]) / (F.col("product_carts").cast("double") * F.col("companion_carts"))
    return top.join(per_product, "product_id").join(other, "companion_id").select(
        "product_id", F.col("rank").cast("int"), "companion_id", "carts_together", "product_carts", lift.alias("lift"))

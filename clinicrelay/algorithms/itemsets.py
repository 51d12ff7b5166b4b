"""Level-wise frequent itemset mining.

MLlib's FP-growth is not used because it serialises its trees recursively: a single basket with a
few hundred frequent items, such as a stock count sent as a dispensation, crashes the executor.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.algorithms.lookups import join_lookup, with_join_hint
from clinicrelay.storage import materialize_checkpoint


def frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return each sorted ``itemset`` that occurs in at least ``min_support_count`` baskets.

    Each input row holds a basket's sorted, distinct ``items`` and its frequency in ``baskets``.
    In the output, ``baskets`` is the itemset's support count.

    Each iteration holds one row per frequent itemset and distinct suffix (the items that follow
    the itemset in a basket). Only frequent itemsets are extended and identical suffixes are merged,
    so the cost depends on the number of distinct baskets rather than the total. Baskets are never
    collected under a single item.
    """
    baskets = _drop_infrequent_items(baskets, min_support_count)
    suffixes = baskets.select(
        F.array().cast("array<string>").alias("itemset"), "items", "baskets"
    )
    levels = []
    while not levels or not suffixes.isEmpty():
        candidates = suffixes.select(
            "*", F.posexplode("items").alias("index", "item")
        ).withColumn("itemset", F.array_append("itemset", F.col("item")))
        counts = candidates.groupBy("itemset").agg(F.sum("baskets").alias("baskets"))
        levels.append(
            materialize_checkpoint(counts.where(F.col("baskets") >= min_support_count))
        )

        suffix = F.slice("items", F.col("index") + 2, F.array_size("items"))
        suffixes = materialize_checkpoint(
            candidates.where(F.col("index") + 1 < F.array_size("items"))
            .join(with_join_hint(levels[-1]), "itemset", "left_semi")
            .groupBy("itemset", suffix.alias("items"))
            .agg(F.sum("baskets").alias("baskets"))
        )
    return reduce(DataFrame.unionByName, levels)


def _drop_infrequent_items(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Prune items below the minimum support, since no frequent itemset can contain them."""
    basket_hash = F.unhex(F.sha2(F.to_json("items"), 256)).alias("basket")
    basket_items = materialize_checkpoint(
        baskets.select(basket_hash, F.explode("items").alias("item"), "baskets")
    )
    counts = basket_items.groupBy("item").agg(F.sum("baskets").alias("baskets"))
    frequent_items = counts.where(F.col("baskets") >= min_support_count).select("item")
    # Identical baskets may span several rows, each of which adds its count to every item.
    items = F.sort_array(F.collect_set("item"))
    basket_count = (F.sum("baskets") / F.size(items)).cast("bigint")
    grouped = join_lookup(basket_items, frequent_items, ["item"], "left_semi").groupBy(
        "basket"
    )
    return materialize_checkpoint(
        grouped.agg(items.alias("items"), basket_count.alias("baskets"))
    )

"""Market basket analysis. The input has one row per occurrence, with string columns `item` and `basket`."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join
from carelake.operators.quality import drop_null_rows
from carelake.sources.scratch import materialize

ITEMS_PER_TILE = 128


def _distinct_basket_items(occurrences: DataFrame) -> DataFrame:
    return materialize(
        drop_null_rows(occurrences, ["basket", "item"])
        .selectExpr("basket", "item")
        .distinct()
    )


def count_item_pairs(
    occurrences: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return exact co-occurrence counts for the item pairs that appear in at least two baskets.

    The columns are `item_a` < `item_b`, `baskets_both`, `baskets_a`, `baskets_b` and `all_baskets`.

    Two optimizations leave the result unchanged. Items found in only one basket are pruned, since they can't
    be in a qualifying pair. The largest basket is never exploded into pairs: any qualifying pair also appears
    in another basket, and its count is incremented if the largest basket contains both items.
    """
    basket_items = _distinct_basket_items(occurrences)
    sizes = aggregate(basket_items, ["basket"], basket_size="count(*)")
    num_baskets, largest_basket = sizes.selectExpr(
        "count(*)", "max(struct(basket_size, basket)).basket"
    ).first()
    flagged = basket_items.withColumn(
        "in_largest", F.col("basket") == F.lit(largest_basket)
    )
    items = aggregate(
        flagged, ["item"], baskets="count(*)", in_largest="bool_or(in_largest)"
    ).filter("baskets > 1")

    pruned = lookup_join(
        lookup_join(flagged.filter("NOT in_largest"), items, "item", "semi"),
        sizes,
        "basket",
        "inner",
    )
    pairs = _count_pairs_by_tile(pruned, items_per_tile)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            items.toDF(f"item_{side}", f"baskets_{side}", f"largest_has_{side}"),
            f"item_{side}",
        )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "together + CAST(largest_has_a AND largest_has_b AS INT) AS baskets_both",
        "baskets_a",
        "baskets_b",
        f"{num_baskets}L AS all_baskets",
    ).filter("baskets_both > 1")


def _count_pairs_by_tile(basket_items: DataFrame, items_per_tile: int) -> DataFrame:
    """Count co-occurrences (`together`) as a block product of the basket-item matrix with itself.

    Large baskets are hashed into tiles, so each block of two tiles is a bounded unit of work that any task
    can process. Pairs are partially aggregated in the task that explodes them, so only counts are shuffled.
    """
    num_tiles = f"ceil(basket_size / {items_per_tile})"
    tiled = basket_items.selectExpr(
        "basket",
        "item",
        f"pmod(xxhash64(item), {num_tiles}) AS tile",
        f"explode(sequence(0, {num_tiles} - 1)) AS partner",
    )
    blocks = aggregate(
        tiled,
        [
            "basket",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        ],
        lows="collect_list(IF(tile <= partner, item, NULL))",
        highs="collect_list(IF(tile >= partner, item, NULL))",
    )
    pairs = (
        blocks.selectExpr(
            "low_tile = high_tile AS diagonal", "highs", "explode(lows) AS low"
        )
        .selectExpr("diagonal", "low", "explode(highs) AS high")
        .filter("NOT diagonal OR low < high")
    )
    return aggregate(
        pairs,
        ["least(low, high) AS item_a", "greatest(low, high) AS item_b"],
        together="count(*)",
    )


def find_frequent_itemsets(
    occurrences: DataFrame, min_support: Fraction, min_baskets: int = 1
) -> DataFrame:
    """Return the itemsets that meet `min_support` and `min_baskets`, as sorted `items`, `baskets` and `support`.

    Infrequent items are pruned before baskets are collected into arrays, so basket size is bounded by the
    number of frequent items, regardless of the input row count.
    """
    basket_items = _distinct_basket_items(occurrences)
    num_baskets = basket_items.selectExpr("count(DISTINCT basket)").first()[0]
    min_count = max(min_baskets, math.ceil(min_support * num_baskets), 1)
    if min_count > num_baskets:
        return occurrences.sparkSession.createDataFrame(
            [], "items array<string>, baskets bigint, support double"
        )

    counts = aggregate(basket_items, ["item"], baskets="count(*)")
    baskets = aggregate(
        lookup_join(basket_items, counts, "item"),
        ["basket"],
        items=f"collect_list(IF(baskets >= {min_count}, item, NULL))",
    )
    # FPGrowth's threshold is ceil(minSupport * count); subtract half a basket to avoid floating-point rounding errors.
    model = FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets)
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS items",
        "freq AS baskets",
        f"freq / {num_baskets} AS support",
    )

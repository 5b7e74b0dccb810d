"""Market basket analysis: find items that frequently co-occur."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize


def frequent_pairs(basket_items_df: DataFrame, block_size: int = 256) -> DataFrame:
    """Return the exact set of item pairs that co-occur in at least two baskets, given ``basket`` and ``item`` rows.

    Each row has ``item_a`` < ``item_b``, the co-occurrence count ``baskets``, the per-item counts ``baskets_a``
    and ``baskets_b``, and the total basket count ``all_baskets``.

    Generating all pairs per basket is quadratic in the largest basket's size. Prefix filtering (Chaudhuri et al.,
    ICDE 2006) avoids this by excluding each item from its largest basket. Two items that share two baskets
    are still paired in the smaller one, and a single lookup checks whether they also share an excluded basket.
    A basket containing the whole catalogue therefore generates no candidate pairs.
    """
    basket_items_df = basket_items_df.select("basket", "item").distinct()
    basket_sizes_df = basket_items_df.groupBy("basket").agg(
        expr("count(*) AS size"), expr("min(item) AS first_item")
    )
    basket_items_df = materialize(
        join_aggregate(basket_items_df, basket_sizes_df, ["basket"]).selectExpr(
            "basket", "item", "size", "item = first_item AS is_first"
        )
    )
    item_stats_df = basket_items_df.groupBy("item").agg(
        expr("count(*) AS baskets"), expr("max(struct(size, basket)) AS largest")
    )
    prefix_df = join_aggregate(
        basket_items_df.filter("size > 1"), item_stats_df, ["item"]
    ).filter("basket <> largest.basket")
    pairs_df = (
        _generate_blocked_pairs(prefix_df, block_size)
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS met"))
    )
    for side in "ab":
        pairs_df = join_aggregate(
            pairs_df,
            item_stats_df.toDF(*(f"{name}_{side}" for name in item_stats_df.columns)),
            [f"item_{side}"],
        )
    # Of the two excluded baskets, only the smaller can contain both items.
    lookups_df = pairs_df.selectExpr(
        "*",
        "least(largest_a, largest_b).basket AS basket",
        "if(largest_a < largest_b, item_b, item_a) AS item",
    )
    return (
        lookups_df.join(basket_items_df, ["basket", "item"], "left")
        .selectExpr(
            "item_a",
            "item_b",
            "met + int(size IS NOT NULL) AS baskets",
            "baskets_a",
            "baskets_b",
        )
        .filter("baskets >= 2")
        .withColumn(
            "all_baskets", basket_items_df.selectExpr("count_if(is_first)").scalar()
        )
    )


def _generate_blocked_pairs(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs per basket. Large baskets are hashed into blocks, with a separate group per block pair."""
    num_blocks_expr = f"int(ceil(size / {block_size}))"
    replicated_df = basket_items_df.selectExpr(
        "basket",
        "item",
        f"pmod(hash(item), {num_blocks_expr}) AS own",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS other",
    )
    block_pairs_df = replicated_df.groupBy(
        "basket", expr("least(own, other) AS low"), expr("greatest(own, other) AS high")
    ).agg(
        expr("collect_list(item) FILTER (WHERE own <= other) AS lows"),
        expr("collect_list(item) FILTER (WHERE own >= other) AS highs"),
    )
    return (
        block_pairs_df.selectExpr(
            "low < high AS apart", "highs", "explode(lows) AS one"
        )
        .selectExpr("apart", "one", "explode(highs) AS two")
        .filter("apart OR one < two")
        .selectExpr("least(one, two) AS item_a", "greatest(one, two) AS item_b")
    )

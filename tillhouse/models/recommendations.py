"""Recommend products based on popularity and each customer's category affinity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from tillhouse.functions.times import utc_midnight
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_aggregate, join_dimension
from tillhouse.operators.ordered import SkewAwareGrouping
from tillhouse.sources.scratch import materialize

# Weight of the global popularity prior, expressed as a number of the customer's own purchases.
_PRIOR_PURCHASES = 3
_RANKS_PER_RUN = 4096


def recommend(
    orders_df: DataFrame, products_df: DataFrame, cutoff_date: date, top_k: int = 10
) -> DataFrame:
    """Return the top unpurchased products for each customer who ordered before ``cutoff_date``, from ``place`` 1.

    Each product is ranked in two scopes (the ``shelf`` column): its category and the whole shop. Its score is
    the sum over both of its share of the scope's purchases times the customer's affinity for the scope. Affinity
    is the number of products the customer bought in the category, or a small constant for the whole shop.

    The ranking within a scope is the same for all customers. A customer's best products are therefore among the
    first ``top_k`` unpurchased ones in each of their scopes, and scoring only these candidates gives the exact top k.
    """
    purchases_df = (
        orders_df.filter(col("order_ts") < utc_midnight(cutoff_date))
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )
    purchases_df = materialize(
        join_dimension(purchases_df, products_df, "product_id", "category")
    )
    scope_keys = ["whole_shop", "shelf"]
    scoped_df = purchases_df.selectExpr(
        "*", "stack(2, false, category, true, NULL) AS (whole_shop, shelf)"
    )

    popularity_df = materialize(
        scoped_df.groupBy(*scope_keys, "product_id").agg(expr("count(*) AS buyers"))
    )
    ranked_df = SkewAwareGrouping.of(popularity_df, *scope_keys).look_back(
        popularity_df, [desc("buyers"), "product_id"], sums={"rank": lit(1)}
    )
    scope_totals_df = popularity_df.groupBy(*scope_keys).agg(
        expr("sum(buyers) AS shelf_buyers")
    )
    ranked_df = materialize(join_aggregate(ranked_df, scope_totals_df, scope_keys))

    # Generate ranks in batches to bound the array size, even for a reseller who has bought the whole catalogue.
    candidate_ranks_df = (
        scoped_df.groupBy("customer_id", *scope_keys)
        .agg(expr("count(*) AS bought"), expr(f"count(*) + {top_k - 1} AS last_rank"))
        .selectExpr("*", f"explode(sequence(0, last_rank, {_RANKS_PER_RUN})) AS run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_RANKS_PER_RUN - 1}, last_rank))) AS rank",
        )
    )
    score_expr = f"buyers * (if(whole_shop, 0, bought / shelf_buyers) + {_PRIOR_PURCHASES} / shop_buyers) AS score"
    candidates_df = (
        join_aggregate(candidate_ranks_df, ranked_df, [*scope_keys, "rank"], "left")
        .withColumn("shop_buyers", purchases_df.selectExpr("count(*)").scalar())
        .selectExpr("customer_id", "product_id", score_expr)
    )
    # Exclude purchased products and ranks past the end of a scope; both have a row with a null score.
    eligible_df = (
        union_all([candidates_df, purchases_df])
        .groupBy("customer_id", "product_id")
        .agg(expr("max(score) AS score"), expr("count(score) = count(*) AS is_open"))
        .filter("is_open")
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    recommendations_df = eligible_df.select(
        "customer_id", row_number().over(score_window).alias("place"), "product_id"
    )
    return recommendations_df.filter(f"place <= {top_k}")

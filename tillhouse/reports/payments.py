"""Payment reports: order reconciliation, retry outcomes and double charge detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tillhouse.functions.money import net_revenue, total
from tillhouse.functions.times import to_micros
from tillhouse.operators.ordered import SkewAwareGrouping


def reconcile_payments(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each order's amount due with its captured amount, including payments with no matching order.

    Cancelled orders have nothing due. Refunded payments are already excluded from the captured amount, so they
    are reported separately rather than subtracted.
    """
    amount_due = when(col("order_status") == "cancelled", 0).otherwise(
        greatest(net_revenue(), lit(0))
    )
    payment_totals = transactions.groupBy("order_id").agg(
        total(expr("if(payment_status = 'captured', amount, 0)")).alias("captured"),
        total(expr("if(payment_status = 'refunded', amount, 0)")).alias("refunded"),
        expr("count(*) AS transactions"),
    )
    return (
        orders.select("order_id", amount_due.cast("decimal(38,2)").alias("amount_due"))
        .join(payment_totals, "order_id", "full")
        .fillna(0, ["captured", "refunded", "transactions"])
        .selectExpr(
            "*",
            """CASE WHEN amount_due IS NULL THEN 'no_order'
                    WHEN captured = amount_due THEN 'settled'
                    WHEN captured > amount_due THEN 'overpaid'
                    WHEN captured = 0 THEN 'unpaid'
                    ELSE 'underpaid' END AS outcome""",
        )
    )


def compute_retry_outcomes(transactions: DataFrame) -> DataFrame:
    """Count first-attempt failures and successful retries, grouped by each order's first payment method.

    Only the first attempt and the first success are needed. Both are ``min`` aggregates, which avoids a sort.
    """
    attempt_struct = (
        "struct(transaction_ts, transaction_id, payment_method, payment_status)"
    )
    order_attempts = transactions.groupBy("order_id").agg(
        expr("count(*) AS attempts"),
        expr(f"min({attempt_struct}) AS opening"),
        expr(
            f"min({attempt_struct}) FILTER (WHERE payment_status IN ('authorized', 'captured', 'refunded')) AS success"
        ),
    )
    outcomes = order_attempts.selectExpr(
        "opening.payment_method AS first_method",
        "attempts",
        "opening.payment_status = 'failed' AS failed",
        "success IS NOT NULL AS succeeded",
        "NOT success.payment_method <=> opening.payment_method AS switched",
    )
    return (
        outcomes.groupBy("first_method")
        .agg(
            expr("count(*) AS orders"),
            expr("sum(attempts) AS attempts"),
            expr("count_if(failed) AS first_failed"),
            expr("count_if(failed AND succeeded) AS recovered"),
            expr("count_if(failed AND succeeded AND switched) AS switched_method"),
        )
        .withColumn("recovery_rate", try_divide("recovered", "first_failed"))
    )


def find_double_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find captured payments made within ``max_gap`` of the previous capture for the same order and amount."""
    captures = transactions.filter("payment_status = 'captured'").select(
        "transaction_id", "order_id", "amount", "transaction_ts"
    )
    by_order_and_amount = SkewAwareGrouping.of(captures, "order_id", "amount")
    sort_cols = ["transaction_ts", "transaction_id"]
    gap_micros = unix_micros("transaction_ts") - unix_micros("former.transaction_ts")
    return (
        by_order_and_amount.look_back(
            captures, sort_cols, last={"former": struct(sort_cols)}
        )
        .filter(gap_micros <= to_micros(max_gap))
        .withColumns(
            {
                "repeats_transaction_id": col("former.transaction_id"),
                "seconds_apart": gap_micros / 1e6,
            }
        )
        .drop("former")
    )

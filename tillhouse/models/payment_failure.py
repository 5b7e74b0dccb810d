"""Predict whether a payment attempt will fail, using only features available when it starts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.times import utc_midnight
from tillhouse.models.classifier import fit_predict_proba

_FEATURES = {
    "method": "lower(payment_method)",
    "hour_of_day": "string(pmod(unix_seconds(transaction_ts), 86400) DIV 3600)",
    "log_amount": "floor(4 * ln(1 + greatest(amount, 0))) / 4",
}


def predict_failures(transactions_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on attempts before ``cutoff_date``; return the rest with their ``probability`` and ``failed`` label."""
    attempts_df = transactions_df.dropna(subset=["payment_status"]).selectExpr(
        "transaction_id",
        "transaction_ts",
        "payment_status = 'failed' AS failed",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    is_train = col("transaction_ts") < utc_midnight(cutoff_date)
    scored_df = fit_predict_proba(
        attempts_df.filter(~is_train),
        attempts_df.filter(is_train),
        list(_FEATURES),
        "failed",
    )
    return scored_df.select("transaction_id", "failed", "probability")

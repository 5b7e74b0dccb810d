"""Audits of feed timeliness and volume.

Window functions here run over daily aggregates, so their size is bounded by the number of days, not data volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    lag,
    lit,
    percentile,
    unix_date,
    when,
)

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.records import get_latest_records
from tillhouse.operators.rules import passes_rules
from tillhouse.sources.scratch import materialize


def late_rows(
    records_df: DataFrame, existing_df: DataFrame, entity: Entity
) -> DataFrame:
    """Simulate one bookmarked load per batch on top of ``existing_df`` and count the records each would skip.

    ``late_rows`` were updated before that day's bookmark. ``unseen_rows`` are valid late rows newer than any
    version of their key seen so far, i.e. actual data loss. ``undated_rows`` have a null ``updated_at``.
    """
    # An unpartitioned window is safe here because its input has one row per day.
    prior_batches_window = Window.orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_valid = passes_rules(entity.rules)
    batch_max_ts_df = (
        get_latest_records(records_df, entity, within=["batch_date"])
        .groupBy("batch_date")
        .agg(F.max(when(is_valid, col("updated_at"))).alias("updated_at"))
    )
    # Existing rows have a null batch date, so they sort before all batches.
    bookmarks_df = union_all(
        [batch_max_ts_df, existing_df.selectExpr("max(updated_at) AS updated_at")]
    ).select(
        "batch_date", F.max("updated_at").over(prior_batches_window).alias("bookmark")
    )
    key_timestamps_df = records_df.select(
        when(is_valid, col(entity.key)).alias("valid_key"), "batch_date", "updated_at"
    )
    prior_max_ts_df = (
        union_all(
            [
                key_timestamps_df,
                existing_df.select(col(entity.key).alias("valid_key"), "updated_at"),
            ]
        )
        .groupBy("valid_key", "batch_date")
        .agg(expr("max(updated_at) AS newest"))
        .select(
            "valid_key",
            "batch_date",
            F.max("newest")
            .over(prior_batches_window.partitionBy("valid_key"))
            .alias("known"),
        )
    )
    # Only late records keep their key and timestamp, so the rest of a batch aggregates to one row before the shuffle.
    counts_df = (
        key_timestamps_df.join(materialize(bookmarks_df), "batch_date")
        .withColumn("late", expr("updated_at < bookmark"))
        .groupBy(
            "batch_date",
            "bookmark",
            expr("if(late, valid_key, NULL) AS valid_key"),
            expr("if(late, updated_at, NULL) AS late_at"),
        )
        .agg(
            expr("count(*) AS records"), expr("count_if(updated_at IS NULL) AS undated")
        )
    )
    unseen_condition = "valid_key IS NOT NULL AND (known >= late_at) IS NOT TRUE"
    return (
        join_aggregate(counts_df, prior_max_ts_df, ["valid_key", "batch_date"], "left")
        .groupBy("batch_date", "bookmark")
        .agg(
            expr("sum(records) AS input_rows"),
            expr("sum(if(late_at IS NULL, 0, records)) AS late_rows"),
            expr(f"sum(if({unseen_condition}, records, 0)) AS unseen_rows"),
            expr("sum(undated) AS undated_rows"),
        )
    )


def arrival_lag(records_df: DataFrame) -> DataFrame:
    """Count typed records per ``entity`` by the lag in days from ``updated_at`` to ``batch_date``.

    ``share_arrived`` is the cumulative share up to that lag, which shows how long daily metrics keep changing.
    Records with a null ``updated_at`` get a separate row with null ``lag_days`` and ``share_arrived``.
    """
    lag_counts_df = records_df.groupBy(
        "entity", datediff("batch_date", utc_date("updated_at")).alias("lag_days")
    ).agg(expr("count(*) AS records"))
    entity_window = Window.partitionBy("entity")
    dated_count = F.sum(when(isnotnull("lag_days"), col("records")))
    return lag_counts_df.withColumn(
        "share_arrived",
        dated_count.over(entity_window.orderBy("lag_days"))
        / dated_count.over(entity_window),
    )


def volume_alerts(
    records_df: DataFrame, factor: float = 2.0, history_days: int = 7
) -> DataFrame:
    """Compare each entity's daily batch size with its median over the preceding ``history_days``.

    An entity's date range runs from its first batch to the latest batch of any entity, so stalled feeds are detected.
    ``status`` is ``missing``, ``low`` or ``high`` (by more than ``factor``), ``unknown`` (no history) or ``normal``.
    """
    batch_counts_df = records_df.groupBy("entity", "batch_date").agg(
        expr("count(*) AS delivered")
    )
    date_spine_df = (
        batch_counts_df.groupBy("entity")
        .agg(expr("min(batch_date) AS first_day"))
        .withColumn("last_day", batch_counts_df.selectExpr("max(batch_date)").scalar())
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS offset"
        )
        .selectExpr("entity", "first_day + offset AS batch_date")
    )
    trailing_window = (
        Window.partitionBy("entity")
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-history_days, -1)
    )
    return (
        date_spine_df.join(batch_counts_df, ["entity", "batch_date"], "left")
        .withColumn("usual_records", percentile("delivered", 0.5).over(trailing_window))
        .selectExpr(
            "entity",
            "batch_date",
            "coalesce(delivered, 0) AS records",
            "usual_records",
            f"""CASE WHEN delivered IS NULL THEN 'missing'
                     WHEN usual_records IS NULL THEN 'unknown'
                     WHEN delivered * {factor} < usual_records THEN 'low'
                     WHEN delivered > usual_records * {factor} THEN 'high'
                     ELSE 'normal' END AS status""",
        )
    )


def rows_per_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per business date for each entity with an event time, to reveal gaps and spikes.

    ``days_since_previous`` is the number of days since the entity's previous date with data.
    """
    business_dates_df = union_all(
        tables[entity.name].withColumns(
            {"entity": lit(entity.name), "business_date": utc_date(entity.event_time)}
        )
        for entity in ENTITIES
        if entity.event_time
    )
    previous_date = lag("business_date").over(
        Window.partitionBy("entity").orderBy("business_date")
    )
    return (
        business_dates_df.groupBy("entity", "business_date")
        .agg(expr("count(*) AS row_count"))
        .withColumn("days_since_previous", datediff("business_date", previous_date))
    )

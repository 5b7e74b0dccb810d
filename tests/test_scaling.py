"""Scalability tests based on query plans and task sizes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import data_dir, collect_sorted, corrupt_parquet_data
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ordered import HOT_KEY_ROWS_CONF, SkewAwareGrouping
from tillhouse.plans.catalog import PLANS
from tillhouse.session import apply_execution_defaults
from tillhouse.sources import scratch
from tillhouse.sources.tables import Table
from tillhouse.sources.upsert import upsert

ROW_COUNT = 60_000


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame with a third of its rows on key 0, and scale down the session's size thresholds to match."""
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    setting(HOT_KEY_ROWS_CONF, 1000)
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_join_aggregate_splits_hot_key(skewed, plan_of):
    joined_df = join_aggregate(
        skewed, skewed.groupBy("key").agg(F.max("value")), ["key"]
    )
    with_task_df = joined_df.withColumn("task", spark_partition_id())
    assert with_task_df.toPandas().task.value_counts().max() < ROW_COUNT / 8
    assert "skew=true" in plan_of(with_task_df)


def test_look_back_splits_hot_key(skewed):
    grouping = SkewAwareGrouping.of(skewed, "key")
    assert collect_sorted(grouping.hot) == [(0,)]
    numbered_df = grouping.look_back(skewed, ["value"], sums={"place": lit(1)})
    hot_key_pdf = (
        numbered_df.withColumn("task", spark_partition_id()).where("key = 0").toPandas()
    )
    assert hot_key_pdf.task.value_counts().max() < ROW_COUNT / 6
    assert hot_key_pdf.sort_values("value").place.tolist() == list(
        range(ROW_COUNT // 3)
    )


@pytest.mark.parametrize(("tasks", "hot"), [(2, [(0,)]), (64, [(0,), (1,)])])
def test_hot_key_detection_depends_on_shuffle_partition_count(
    spark, setting, tasks, hot
):
    setting("spark.sql.shuffle.partitions", tasks)
    key_expr = "CASE WHEN id < 100000 THEN 0 WHEN id < 130000 THEN 1 WHEN id < 134000 THEN 2 ELSE id END AS key"
    assert (
        collect_sorted(
            SkewAwareGrouping.of(spark.range(300_000).selectExpr(key_expr), "key").hot
        )
        == hot
    )


def test_large_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table(spark, tmp_path / "table", ["part"])
    table.overwrite(skewed.selectExpr("int(key % 20) AS part", "value"))
    assert len(table.read([0]).inputFiles()) > 2 * len(table.read([1]).inputFiles())


def test_upsert_skips_files_outside_incoming_key_ranges(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "format_string('id%04d', id) AS key", "1 AS updated_at", "id DIV 1000 AS day"
    )
    table = Table(spark, tmp_path / "table", ["day"])
    table.overwrite(df)
    corrupt_parquet_data(tmp_path.glob("table/day=1/*.parquet"))
    upsert(
        table,
        df.where("key IN ('id0007', 'id2007')").withColumn("updated_at", lit(2)),
        ["key"],
    )
    assert collect_sorted(table.read([0, 2]), "count(*)", "sum(updated_at)") == [
        (2000, 2002)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read([1]).collect()


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_shuffles_only_changed_rows_when_keys_fit_in_broadcast(
    spark, tmp_path, setting, shuffles_of, broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.tillhouse.broadcastBytes", 10_000 if broadcast else 100)
    table = Table(spark, tmp_path / "table", ["day"])
    table.overwrite(
        spark.range(3000).selectExpr("id AS key", "1 AS updated_at", "id % 3 AS day")
    )
    incoming_df = spark.range(2990, 3010).selectExpr(
        "id AS key", "int(id % 2) AS updated_at", "1L AS day"
    )
    shuffled_rows = sum(
        row_count
        for row_count, _ in shuffles_of(lambda: upsert(table, incoming_df, ["key"]))
    )
    upserted_rows = {
        key: (key, key % 2, 1) for key in range(2990, 3010) if key % 2 or key >= 3000
    }
    assert collect_sorted(table.read()) == [
        upserted_rows.get(key, (key, 1, key % 3)) for key in range(3010)
    ]
    assert (shuffled_rows < 100) == broadcast


def test_repeated_upserts_do_not_accumulate_small_files(spark, tmp_path):
    table = Table(spark, tmp_path / "table", ["day"])
    for key in range(6):
        upsert(
            table,
            spark.range(key, key + 1).selectExpr(
                "id AS key", "1 AS updated_at", "1 AS day"
            ),
            ["key"],
        )
        assert len(table.read().inputFiles()) <= 3
    assert table.count() == 6


def test_entity_filter_is_pushed_down_and_payloads_are_parsed_once(spark, plan_of):
    plan = plan_of(
        PLANS["bronze_parse_orders"](spark, data_dir("sf0.001")).where("quantity > 1")
    )
    assert "EqualTo(entity,orders)" in plan and plan.count("from_json(") == 1


def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, plan_of):
    plan = plan_of(PLANS["dedupe_latest_events"](spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    [
        "bronze_lineage_audit",
        "cart_abandonment",
        "customer_overview",
        "customer_visits",
        "late_rows_audit",
        "order_price_as_of",
        "order_view_attribution",
        "ordered_funnel",
        "rolling_sales",
        "top_products",
    ],
)
def test_joins_need_no_broadcast_cartesian_product_or_python_udf(
    spark, setting, plan_of, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Broadcast|Cartesian|Python", plan_of(PLANS[name](spark, data_dir("sf0.001")))
    )


def test_execution_defaults_do_not_override_explicit_config(spark, setting):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    apply_execution_defaults(spark)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        path.startswith(tmp_path.as_uri())
        for path in scratch.materialize(session.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)

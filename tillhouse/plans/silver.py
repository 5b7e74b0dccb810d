"""Plans for initial and incremental loads of the silver tables."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    EVENTS,
    ORDERS,
    PRODUCTS,
    TRANSACTIONS,
    Entity,
)
from tillhouse.functions.money import total
from tillhouse.jobs.gate import check_gate
from tillhouse.jobs.silver import (
    bronze_records,
    load,
    rebuild_as_of,
    report_table,
    transform,
    write_outputs,
)
from tillhouse.operators.frames import cached, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.merge import merge
from tillhouse.operators.records import (
    get_accepted_records,
    union_entities,
    get_latest_records,
    normalize_strings,
    with_partition_date,
)
from tillhouse.operators.rules import required_rule
from tillhouse.parallel import for_each_entity
from tillhouse.plans.stores import import_bronze, create_store
from tillhouse.reports.browsing import last_interactions
from tillhouse.sources.bookmarks import Bookmark
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import Store, open_quarantine_table, open_silver_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.upsert import summarize_partition_changes, upsert

# A user-defined entity: the latest event per customer and device type.
CUSTOMER_DEVICES = Entity(
    name="customer_devices",
    fields={
        name: EVENTS.fields[name]
        for name in (
            "customer_id",
            "device_type",
            "event_ts",
            "event_id",
            "session_id",
            "event_type",
        )
    },
    rules=(
        required_rule("customer_id"),
        required_rule("device_type"),
        required_rule("event_ts"),
    ),
    keys=("customer_id", "device_type"),
    changed_at="event_ts",
)


def normalize_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim strings and convert blanks to null in the customer feed, counting the changed fields per row."""
    return normalize_strings(
        Dataset.open(spark, data_dir).raw(CUSTOMERS), count_as="changed_fields"
    )


def dedupe_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each event, with the number of ``versions`` received."""
    return get_latest_records(
        Dataset.open(spark, data_dir).typed(EVENTS), EVENTS, count_as="versions"
    )


def dedupe_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest interaction per customer and product."""
    return last_interactions(Dataset.open(spark, data_dir).stored(EVENTS))


def _run_initial_load(dataset: Dataset, entity: Entity) -> DataFrame:
    store = create_store(dataset)
    load(bronze_records(dataset.bronze(), entity), entity, store)
    silver_df = open_silver_table(dataset.spark, store.silver, entity).read()
    return silver_df.select(*entity.fields, "ingestion_ts", *entity.partition_by)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after an initial load from bronze."""
    return _run_initial_load(Dataset.open(spark, data_dir), CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table after an initial load from bronze."""
    return _run_initial_load(Dataset.open(spark, data_dir), PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after an initial load from bronze."""
    return _run_initial_load(Dataset.open(spark, data_dir), ORDERS)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments table after an initial load from bronze."""
    return _run_initial_load(Dataset.open(spark, data_dir), TRANSACTIONS)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storefront events table after an initial load from bronze."""
    return _run_initial_load(Dataset.open(spark, data_dir), EVENTS)


def _read_quality_reports(spark: SparkSession, store: Store) -> DataFrame:
    """Read the quality reports of all entities, adding each entity's current ``bookmark``."""

    def read_report(entity: Entity) -> DataFrame:
        bookmark = lit(Bookmark(spark, store.bookmarks, entity.name).updated_at).cast(
            "timestamp"
        )
        return (
            report_table(spark, store.reports, entity)
            .read()
            .withColumn("bookmark", bookmark)
        )

    return union_all(for_each_entity(spark, read_report).values())


def silver_transform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on all bronze data, and return each entity's quality report and bookmark."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    import_bronze(dataset, store)
    transform(spark, store)
    return _read_quality_reports(spark, store).select(
        "entity",
        "input_rows",
        "total_rows",
        "accepted_rows",
        "rejected_rows",
        "rule_hits",
        "bookmark",
    )


def silver_incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the order feed from the stored bookmark, and return the orders table."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset, ORDERS)
    load(dataset.typed(ORDERS), ORDERS, store)
    return (
        open_silver_table(spark, store.silver, ORDERS)
        .read()
        .select(*ORDERS.fields, "order_date")
    )


def silver_incremental_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all five feeds, each from its own bookmark, and return row counts per entity."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset, *ENTITIES)

    def load_entity(entity: Entity) -> DataFrame:
        previous_version = open_silver_table(spark, store.silver, entity).version
        load(dataset.typed(entity), entity, store)
        table = open_silver_table(spark, store.silver, entity)
        return union_all(
            [
                table.read(version=previous_version).selectExpr("-1 AS sign"),
                table.read().selectExpr("1 AS sign"),
            ]
        )

    signed_rows = for_each_entity(spark, load_entity)
    row_counts = (
        union_entities(lambda entity: signed_rows[entity.name])
        .groupBy("entity")
        .agg(
            expr("sum(sign) AS inserted_rows"),
            expr("count_if(sign = 1) AS silver_rows"),
        )
    )
    count_cols = [
        "input_rows",
        "late_rows",
        "accepted_rows",
        "rejected_rows",
        "inserted_rows",
        "silver_rows",
    ]
    return (
        _read_quality_reports(spark, store)
        .join(row_counts, "entity", "left")
        .fillna(0)
        .select("entity", *count_cols, "bookmark")
    )


def silver_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    run_starts: tuple[date, ...] = (date(2025, 5, 6), date(2025, 5, 11)),
    stopped_run: int = 2,
) -> DataFrame:
    """Simulate failure recovery: load payments in several runs, interrupting one before it commits its bookmark.

    Returns each run's stored report and resulting state. The retry is idempotent, so the interruption
    affects neither.
    """
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    run_states = []
    for run_no, (start_date, next_start_date) in enumerate(
        pairwise([None, *run_starts, None]), start=1
    ):
        records = dataset.typed(TRANSACTIONS)
        if start_date:
            records = records.filter(col("batch_date") >= start_date)
        if next_start_date:
            records = records.filter(col("batch_date") < next_start_date)
        if run_no == stopped_run:
            write_outputs(
                records,
                TRANSACTIONS,
                store,
                Bookmark(spark, store.bookmarks, TRANSACTIONS.name),
            )
        load(records, TRANSACTIONS, store)
        bookmark = Bookmark(spark, store.bookmarks, TRANSACTIONS.name).updated_at
        state_cols = [
            lit(run_no).alias("run_no"),
            expr("count(*) AS silver_rows"),
            total("amount").alias("silver_amount"),
            lit(bookmark).cast("timestamp").alias("bookmark"),
        ]
        run_states.append(
            materialize(
                open_silver_table(spark, store.silver, TRANSACTIONS)
                .read()
                .select(state_cols)
            )
        )
    quarantined_df = open_quarantine_table(spark, store.quarantine, TRANSACTIONS).read()
    return (
        report_table(spark, store.reports, TRANSACTIONS)
        .read()
        .select("run_no", "accepted_rows", "rejected_rows")
        .join(
            quarantined_df.groupBy("run_no").agg(expr("count(*) AS quarantine_rows")),
            "run_no",
            "left",
        )
        .join(union_all(run_states), "run_no")
        .fillna(0)
    )


def silver_declared_entity(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2025, 5, 8)
) -> DataFrame:
    """Load the composite-key ``CUSTOMER_DEVICES`` entity in two runs, check the quality gate, and return its table."""
    dataset = Dataset.open(spark, data_dir)
    entity = CUSTOMER_DEVICES
    store = create_store(dataset)
    records = dataset.typed(EVENTS).select(*entity.fields, "batch_date")
    for run_filter in (
        col("batch_date") < second_run_from,
        col("batch_date") >= second_run_from,
    ):
        load(records.filter(run_filter), entity, store)
    check_gate(spark, store.silver, store.quarantine, [entity])
    return open_silver_table(spark, store.silver, entity).read().select(*entity.fields)


def bronze_reprocess_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 5, 9)
) -> DataFrame:
    """Rebuild the payments table from bronze as of the end of ``day``, and return it with lineage columns."""
    dataset = Dataset.open(spark, data_dir)
    table = rebuild_as_of(
        dataset.bronze(), TRANSACTIONS, day, create_store(dataset).silver
    )
    return table.read().select(
        *TRANSACTIONS.fields, "ingestion_ts", "batch_id", "source_file", "source_system"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full customer feed into the stored customers, and return the table with each row's ``origin``."""
    dataset = Dataset.open(spark, data_dir)
    table = open_silver_table(spark, create_store(dataset, CUSTOMERS).silver, CUSTOMERS)
    previous_version = table.version
    incoming_df = materialize(get_accepted_records(dataset.typed(CUSTOMERS), CUSTOMERS))
    upsert(table, incoming_df, CUSTOMERS.keys)
    timestamp_dfs = (
        df.select("customer_id", "updated_at")
        for df in (table.read(version=previous_version), incoming_df)
    )
    origins_df = merge(*timestamp_dfs, CUSTOMERS.keys, origin_as="origin")
    return join_dimension(table.read(), origins_df, "customer_id", "origin").select(
        *CUSTOMERS.fields, "origin"
    )


def upsert_moved_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full order feed, and report what was added, removed and rewritten per date partition."""
    dataset = Dataset.open(spark, data_dir)
    table = open_silver_table(spark, create_store(dataset, ORDERS).silver, ORDERS)
    previous_version = table.version
    with cached(
        with_partition_date(get_accepted_records(dataset.typed(ORDERS), ORDERS), ORDERS)
    ) as incoming_df:
        upsert(table, incoming_df, ["order_id"])
    return summarize_partition_changes(table, previous_version, ["order_id"])


def upsert_new_columns(
    spark: SparkSession, data_dir: str, widened_on: date = date(2025, 5, 9)
) -> DataFrame:
    """Load orders in two runs, evolving the schema with ``sales_channel`` and ``coupon_code`` in the second."""
    dataset = Dataset.open(spark, data_dir)
    store = create_store(dataset)
    evolved_entity = ORDERS.widened(sales_channel="string", coupon_code="string")
    is_first_run = col("ingestion_date") < widened_on
    load(
        bronze_records(dataset.bronze().filter(is_first_run), ORDERS),
        ORDERS,
        store,
        skip_late=False,
    )
    load(
        bronze_records(dataset.bronze().filter(~is_first_run), evolved_entity),
        evolved_entity,
        store,
        skip_late=False,
    )
    return (
        open_silver_table(spark, store.silver, evolved_entity)
        .read()
        .select(*evolved_entity.fields)
    )

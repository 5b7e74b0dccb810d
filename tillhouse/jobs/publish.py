"""Publishing of gold tables to a relational database for reporting tools."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, format_string, raise_error, when
from pyspark.sql.types import DecimalType

from tillhouse.operators.frames import literal_frame
from tillhouse.parallel import run_in_parallel
from tillhouse.session import is_local
from tillhouse.sources.tables import Table

_CONFIG_PREFIX = "spark.tillhouse.serving."
_MAX_LOAD_ATTEMPTS = 4

# Derby and Db2 limit decimal precision, and Spark would fit a wider decimal by dropping its fractional digits.
_MAX_DECIMAL_PRECISION = {"derby": 31, "db2": 31}

# Metadata table in the serving database that tracks the published version of each table.
_VERSIONS_TABLE = "published_versions"


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds the credentials; ``connections`` limits concurrent writers per table."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return int(
            self.read(spark, f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        )

    def write(self, rows: DataFrame, table: str, mode: str) -> None:
        max_precision = _MAX_DECIMAL_PRECISION.get(self.url.split(":")[1], 38)
        downcast_columns = {
            column.name: _checked_downcast(
                rows[column.name], DecimalType(max_precision, column.dataType.scale)
            )
            for column in rows.schema
            if isinstance(column.dataType, DecimalType)
            and column.dataType.precision > max_precision
        }
        writer = rows.withColumns(downcast_columns).write.options(
            numPartitions=self.connections, batchsize=10_000
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction that commits when the block exits and rolls back on error."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        # Connect through Spark's dialect, as its JDBC writer does, so that drivers passed with --jars are found.
        connection = (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def get_serving_database(spark: SparkSession, *, or_embedded: bool = False) -> Database:
    """Return the database configured in ``spark.tillhouse.serving.url``.

    Other settings under ``spark.tillhouse.serving.``, such as ``user``, become connection properties. For test runs,
    ``or_embedded`` lets a local session with no URL fall back to an in-memory Derby database private to its process.
    """
    settings = {
        name.removeprefix(_CONFIG_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(_CONFIG_PREFIX)
    }
    if "url" in settings:
        return Database(settings.pop("url"), settings)
    if not (or_embedded and is_local(spark)):
        raise RuntimeError(
            f"set {_CONFIG_PREFIX}url to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database("jdbc:derby:memory:serving;create=true")


def publish(
    spark: SparkSession, tables: Mapping[str, Table], database: Database
) -> dict[str, int]:
    """Sync the given tables to database tables of the same name, and return the row count of each.

    Only date partitions that changed since the last publish are sent. Executors load them into staging tables in
    parallel. A single transaction then updates all target tables and records their versions, so readers never see
    a partial load, and grants and indexes are preserved.
    """
    database.write(
        literal_frame(spark, [], "table_name string, version int, write_id string"),
        _VERSIONS_TABLE,
        "ignore",
    )
    published_versions = {
        name: (version, write_id)
        for name, version, write_id in database.read(spark, _VERSIONS_TABLE).collect()
    }
    current_versions = {
        name: (table.version, table.write_id(table.version))
        for name, table in tables.items()
    }
    pending_dates = {
        name: _changed_dates(table, *published_versions.get(name, (0, None)))
        for name, table in tables.items()
        if published_versions.get(name) != current_versions[name]
    }
    changed_dfs = {
        name: tables[name].read(dates) for name, dates in pending_dates.items()
    }
    staging_tables = {}
    try:
        for name, df in changed_dfs.items():
            staging_table = f"{name}_{uuid4().hex[:12]}"
            database.write(df.limit(0), name, "ignore")
            database.write(df.limit(0), staging_table, "error")
            staging_tables[name] = staging_table
        load_tasks = (
            partial(_load_staging_table, database, df, staging_tables[name])
            for name, df in changed_dfs.items()
        )
        staged_counts = dict(zip(changed_dfs, run_in_parallel(spark, *load_tasks)))
        quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        ).quoteIdentifier
        with database.transaction(spark) as statement:
            for name, df in changed_dfs.items():
                predicate = (
                    "1 = 1"
                    if pending_dates[name] is None
                    else _date_in_predicate(
                        quote(tables[name].partition_by[0]), pending_dates[name]
                    )
                )
                statement.execute(f"DELETE FROM {name} WHERE {predicate}")
                columns = ", ".join(map(quote, df.columns))
                insert_sql = f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_tables[name]}"
                if statement.executeLargeUpdate(insert_sql) != staged_counts[name]:
                    raise RuntimeError(
                        f"{staging_tables[name]} changed after it was loaded"
                    )
            statement.execute(f"DELETE FROM {_VERSIONS_TABLE}")
            for name, (version, write_id) in (
                published_versions | current_versions
            ).items():
                statement.execute(
                    f"INSERT INTO {_VERSIONS_TABLE} VALUES ('{name}', {version}, '{write_id or ''}')"
                )
        return {name: table.count() for name, table in tables.items()}
    finally:
        with database.transaction(spark) as statement:
            for staging_table in staging_tables.values():
                statement.execute(f"DROP TABLE {staging_table}")


def _changed_dates(
    table: Table, version: int, write_id: str | None
) -> set[str | None] | None:
    """Return the dates changed since the published version, or None if unknown and a full refresh is needed."""
    if write_id and write_id == table.write_id(version) and table.partition_by:
        if dict(table.read([]).dtypes)[table.partition_by[0]] == "date":
            return table.changed_since(version)
    return None


def _date_in_predicate(column: str, dates: set[str | None]) -> str:
    """Build a date predicate in portable JDBC escape syntax, chunking IN lists to stay within database limits."""
    date_literals = sorted(f"{{d '{day}'}}" for day in dates if day)
    in_clauses = [
        f"{column} IN ({', '.join(date_literals[start : start + 1000])})"
        for start in range(0, len(date_literals), 1000)
    ]
    return " OR ".join([f"{column} IS NULL" if None in dates else "1 = 0", *in_clauses])


def _checked_downcast(amount: Column, target_type: DecimalType) -> Column:
    """Cast to a narrower decimal and fail the job on overflow, even in a non-ANSI session that would return null."""
    overflow_error = raise_error(
        format_string(
            f"%s does not fit the database's {target_type.simpleString()}", amount
        )
    )
    return when(
        amount.isNotNull(), coalesce(amount.try_cast(target_type), overflow_error)
    )


def _load_staging_table(database: Database, rows: DataFrame, table: str) -> int:
    """Load exactly these rows into an empty staging table, and return the row count.

    If an executor is lost just after a task commits, the retried task inserts duplicates. A row count check
    detects this, and the table is cleared and reloaded.
    """
    spark = rows.sparkSession
    expected_count = rows.count()
    for _ in range(_MAX_LOAD_ATTEMPTS):
        database.write(rows, table, "append")
        if database.count(spark, table) == expected_count:
            return expected_count
        with database.transaction(spark) as statement:
            statement.execute(f"DELETE FROM {table}")
    raise RuntimeError(
        f"{table} did not get its {expected_count} rows in {_MAX_LOAD_ATTEMPTS} attempts"
    )

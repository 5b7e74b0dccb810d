"""Schemas and validation rules for the five source entities that a shop exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tillhouse.operators.rules import Rule, required_rule

MONEY_TYPE = "decimal(12,2)"


@dataclass(frozen=True)
class Entity:
    """A source entity definition. ``fields`` maps column names to SQL types in schema order.

    ``keys`` are the primary key columns and default to the first field. The latest version of a record is the one
    with the greatest value in the ``changed_at`` timestamp column.

    Fact entities name their event timestamp column in ``event_time``. Their tables are
    partitioned by ``date_column``, the UTC date of that timestamp.
    """

    name: str
    fields: Mapping[str, str]
    rules: tuple[Rule, ...] = ()
    event_time: str | None = None
    date_column: str | None = None
    keys: tuple[str, ...] = ()
    changed_at: str = "updated_at"

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys) or tuple(self.fields)[:1])
        if unknown_keys := set(self.keys) - set(self.fields):
            raise ValueError(
                f"{self.name} has no field {', '.join(sorted(unknown_keys))} for its key"
            )

    @property
    def key(self) -> str:
        """The primary key column. Raises ``ValueError`` for a composite key."""
        [key] = self.keys
        return key

    @property
    def attributes(self) -> list[str]:
        """All column names except the keys and the change timestamp."""
        return [
            name for name in self.fields if name not in (*self.keys, self.changed_at)
        ]

    @property
    def partition_by(self) -> list[str]:
        return [self.date_column] if self.date_column else []

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())

    @property
    def text_schema(self) -> str:
        """The all-string DDL schema of the raw feed, before casting."""
        return ", ".join(f"{name} string" for name in self.fields)

    def widened(self, **fields: str) -> Entity:
        """Return a copy with ``fields`` appended, to support additive schema evolution in the source."""
        return replace(self, fields={**self.fields, **fields})


# These schemas match the shop's export formats. Rule names are persisted in quarantine tables and reports.
CUSTOMERS = Entity(
    name="customers",
    fields={
        "customer_id": "string",
        "email": "string",
        "full_name": "string",
        "city": "string",
        "state": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    rules=(
        required_rule("customer_id"),
        required_rule("email"),
        Rule("invalid_customer_timestamp", "created_at IS NULL OR updated_at IS NULL"),
    ),
)

PRODUCTS = Entity(
    name="products",
    fields={
        "product_id": "string",
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "unit_price": MONEY_TYPE,
        "is_active": "boolean",
        "updated_at": "timestamp",
    },
    rules=(
        required_rule("product_id"),
        Rule("invalid_unit_price", "unit_price <= 0"),
    ),
)

ORDERS = Entity(
    name="orders",
    fields={
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_ts": "timestamp",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "discount_amount": MONEY_TYPE,
        "order_status": "string",
        "updated_at": "timestamp",
    },
    rules=(
        required_rule("order_id"),
        required_rule("customer_id"),
        Rule("invalid_quantity", "quantity <= 0"),
        Rule("invalid_order_ts", "order_ts IS NULL OR updated_at IS NULL"),
        Rule("invalid_order_amount", "unit_price <= 0 OR discount_amount < 0"),
    ),
    event_time="order_ts",
    date_column="order_date",
)

TRANSACTIONS = Entity(
    name="transactions",
    fields={
        "transaction_id": "string",
        "order_id": "string",
        "transaction_ts": "timestamp",
        "payment_method": "string",
        "payment_status": "string",
        "amount": MONEY_TYPE,
        "currency": "string",
        "updated_at": "timestamp",
    },
    rules=(
        required_rule("transaction_id"),
        required_rule("order_id"),
        Rule("invalid_transaction_ts", "transaction_ts IS NULL OR updated_at IS NULL"),
        Rule("invalid_transaction_amount", "amount <= 0"),
        Rule("invalid_currency", "currency <> 'BRL'"),
    ),
    event_time="transaction_ts",
    date_column="transaction_date",
)

EVENTS = Entity(
    name="events",
    fields={
        "event_id": "string",
        "customer_id": "string",
        "session_id": "string",
        "event_ts": "timestamp",
        "event_type": "string",
        "product_id": "string",
        "device_type": "string",
        "updated_at": "timestamp",
    },
    rules=(
        required_rule("event_id"),
        required_rule("session_id"),
        Rule("invalid_event_ts", "event_ts IS NULL OR updated_at IS NULL"),
    ),
    event_time="event_ts",
    date_column="event_date",
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, TRANSACTIONS, EVENTS)

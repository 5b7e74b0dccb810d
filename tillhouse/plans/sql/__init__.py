"""Reference implementations of the plans in DuckDB SQL, kept as simple as possible.

``NAME.sql`` is the reference query for the plan of that name. It reads the dataset's tables and the shared views
below, which :func:`load_query` prepends as CTEs. The tests compare each plan's output with its reference query.
"""

from __future__ import annotations

import re
from importlib.resources import files

from tillhouse.entities import ENTITIES, ORDERS, Entity

# SQL templates that parse a trimmed string ``{0}`` into each data type.
TYPED_VALUE_SQL = {
    "string": "nullif({0}, '')",
    "int": r"if(regexp_full_match({0}, '[+-]?\d+'), try_cast({0} AS INTEGER), NULL)",
    "decimal(12,2)": r"if(regexp_full_match({0}, '[+-]?\d+(\.\d+)?'), try_cast({0} AS DECIMAL(12,2)), NULL)",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "timestamp": (
        r"if(regexp_full_match({0}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?"
        r"(Z|[+-]\d\d:\d\d)?)?'), timezone('UTC', try_cast(regexp_extract({0}, '^.{{10}}[T 0-9:.]*') AS TIMESTAMP)"
        r" - coalesce(try_cast(ltrim(regexp_extract({0}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),"
        r" INTERVAL 0 HOUR)), NULL)"
    ),
}

# Predicates that are true when a typed record violates a validation rule. Nulls are handled explicitly.
RULE_VIOLATION_SQL = {
    "customers": {
        "missing_customer_id": "customer_id IS NULL",
        "missing_email": "email IS NULL",
        "invalid_customer_timestamp": "created_at IS NULL OR updated_at IS NULL",
    },
    "products": {
        "missing_product_id": "product_id IS NULL",
        "invalid_unit_price": "coalesce(unit_price, 0) <= 0",
    },
    "orders": {
        "missing_order_id": "order_id IS NULL",
        "missing_customer_id": "customer_id IS NULL",
        "invalid_quantity": "coalesce(quantity, 0) <= 0",
        "invalid_order_ts": "order_ts IS NULL OR updated_at IS NULL",
        "invalid_order_amount": "coalesce(unit_price, 0) <= 0 OR coalesce(discount_amount, -1) < 0",
    },
    "transactions": {
        "missing_transaction_id": "transaction_id IS NULL",
        "missing_order_id": "order_id IS NULL",
        "invalid_transaction_ts": "transaction_ts IS NULL OR updated_at IS NULL",
        "invalid_transaction_amount": "coalesce(amount, 0) <= 0",
        "invalid_currency": "currency IS DISTINCT FROM 'BRL'",
    },
    "events": {
        "missing_event_id": "event_id IS NULL",
        "missing_session_id": "session_id IS NULL",
        "invalid_event_ts": "event_ts IS NULL OR updated_at IS NULL",
    },
}

# View templates, instantiated once per entity ``{e}``. Each view may reference those defined before it.
ENTITY_VIEWS_SQL = {
    "typed_{e}": "SELECT *, {broken} AS broken FROM (SELECT {from_text}, batch_date FROM raw_{e})",
    "valid_{e}": "SELECT * FROM typed_{e} WHERE broken = []",
    "latest_{e}": """SELECT * FROM typed_{e} QUALIFY {key} IS NULL
        OR row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, batch_date DESC, {others}) = 1""",
    "accepted_{e}": "SELECT * FROM latest_{e} WHERE broken = []",
    "batch_latest_{e}": """SELECT * FROM typed_{e} QUALIFY {key} IS NULL
        OR row_number() OVER (PARTITION BY {key}, batch_date ORDER BY updated_at DESC, {others}) = 1""",
    "timed_{e}": """SELECT *, coalesce(updated_at < (SELECT max(updated_at) FROM stored_{e}), false) AS late
        FROM typed_{e}""",
    "on_time_{e}": """SELECT * FROM timed_{e} WHERE NOT late QUALIFY {key} IS NULL
        OR row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, batch_date DESC, {others}) = 1""",
    "incremented_{e}": """SELECT {fields} FROM on_time_{e} WHERE broken = []
        UNION ALL SELECT * FROM stored_{e} WHERE {key} NOT IN (SELECT {key} FROM on_time_{e} WHERE broken = [])""",
    "upserted_{e}": """SELECT * FROM (FROM stored_{e} UNION ALL BY NAME FROM accepted_{e})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, batch_date DESC) = 1""",
    "streamed_{e}": """SELECT * FROM (FROM stored_{e} UNION ALL BY NAME FROM valid_{e})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, batch_date DESC, {others}) = 1""",
    "parsed_{e}": """SELECT *, {broken} AS broken
        FROM (SELECT {from_payload}, * FROM bronze_objects WHERE entity = '{entity}')""",
    "bronze_latest_{e}": """SELECT * EXCLUDE (entity) FROM parsed_{e} QUALIFY {key} IS NULL
        OR row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, ingestion_ts DESC, {others},
                              payload DESC, source_file DESC, batch_id DESC) = 1""",
}

BRONZE_OBJECTS_SQL = """SELECT *,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM bronze_records"""

ORDER_FACTS_SQL = """SELECT o.*, timezone('UTC', order_ts)::DATE AS order_date,
        date_trunc('month', timezone('UTC', order_ts))::DATE AS order_month,
        quantity::DECIMAL(21,0) * o.unit_price AS gross, gross - discount_amount AS net,
        city, state, category, product_name
    FROM stored_orders o LEFT JOIN stored_customers USING (customer_id) LEFT JOIN stored_products USING (product_id)"""


def _build_entity_views(name: str, entity: Entity) -> dict[str, str]:
    def build_typed_columns(source_template: str) -> str:
        return ", ".join(
            TYPED_VALUE_SQL[sql_type].format(
                f"trim({source_template.format(field)}, ' ')"
            )
            + f" AS {field}"
            for field, sql_type in entity.fields.items()
        )

    checks = ", ".join(
        f"if({predicate}, '{rule}', NULL)"
        for rule, predicate in RULE_VIOLATION_SQL[entity.name].items()
    )
    params = {
        "e": name,
        "entity": entity.name,
        "key": entity.key,
        "fields": ", ".join(entity.fields),
        "others": ", ".join(f"{field} DESC" for field in entity.attributes),
        "from_text": build_typed_columns("{}"),
        "from_payload": build_typed_columns("json_extract_string(object, '$.{}')"),
        "broken": f"list_sort(list_distinct([{checks}]))",
    }
    return {
        view.format(**params): body.format(**params)
        for view, body in ENTITY_VIEWS_SQL.items()
    }


def _build_shared_views() -> dict[str, str]:
    views = {"bronze_objects": BRONZE_OBJECTS_SQL, "order_facts": ORDER_FACTS_SQL}
    for entity in ENTITIES:
        views |= _build_entity_views(entity.name, entity)
    views |= _build_entity_views(
        "wide_orders", ORDERS.widened(sales_channel="string", coupon_code="string")
    )
    for prefix in (
        "raw",
        "stored",
        "typed",
        "timed",
        "latest",
        "batch_latest",
        "on_time",
        "bronze_latest",
    ):
        views[f"all_{prefix}"] = " UNION ALL BY NAME ".join(
            f"SELECT '{entity.name}' AS entity, {entity.key} AS record_key, * FROM {prefix}_{entity.name}"
            for entity in ENTITIES
        )
    entity_rows = ", ".join(
        f"('{entity.name}', {list(entity.fields)})" for entity in ENTITIES
    )
    rule_rows = ", ".join(
        f"('{entity}', '{rule}')"
        for entity, rules in RULE_VIOLATION_SQL.items()
        for rule in rules
    )
    return views | {
        "entities": f"SELECT * FROM (VALUES {entity_rows}) AS declared(entity, fields)",
        "rule_names": f"SELECT * FROM (VALUES {rule_rows}) AS declared(entity, rejection_reason)",
    }


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def with_views(query: str) -> str:
    """Prepend the shared views a query references as CTEs, so that it depends only on the dataset's tables."""
    ctes: list[str] = []
    for name, body in reversed(_build_shared_views().items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({body})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def load_query(name: str) -> str:
    return with_views(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )

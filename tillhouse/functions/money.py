"""Order revenue expressions. All amounts remain exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def gross_revenue() -> Column:
    """Return quantity times the order's unit price, which may differ from the catalog price."""
    return expr("quantity * unit_price")


def net_revenue() -> Column:
    """Return gross revenue minus the order's discount; negative if the discount exceeds gross revenue."""
    return expr("quantity * unit_price - discount_amount")


def is_sale() -> Column:
    """Return a filter for orders that count as sales: status is non-null and not exactly ``cancelled``."""
    return expr("order_status <> 'cancelled'")


def total(amount: Column | str, precision: int = 38) -> Column:
    """Sum an amount and cast to a fixed precision, so the result type does not depend on how it was aggregated."""
    return F.sum(amount).cast(f"decimal({precision},2)")

"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import bronze, gold, models, quality, reports, silver, streams

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (bronze, silver, gold, quality, reports, streams, models)
    for name, function in getmembers(module, isfunction)
    if not name.startswith("_")
    and list(signature(function).parameters)[:2] == ["spark", "data_dir"]
}

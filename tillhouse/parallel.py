"""Concurrent submission of independent Spark jobs, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.entities import ENTITIES, Entity

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    Actions inherit the caller's job group and tags. If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each_entity(
    spark: SparkSession,
    action: Callable[[Entity], Result],
    entities: Sequence[Entity] = ENTITIES,
) -> dict[str, Result]:
    """Run ``action`` concurrently for each entity and return the results keyed by entity name."""
    results = run_in_parallel(spark, *(partial(action, entity) for entity in entities))
    return {entity.name: result for entity, result in zip(entities, results)}

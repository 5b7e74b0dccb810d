"""Data quality rules: named SQL conditions that identify invalid rows, evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, array_join, explode, expr, when


class Rule(NamedTuple):
    """A data quality rule that a row violates unless ``broken_when`` evaluates to false.

    A null result counts as a violation, so ``quantity <= 0`` also catches a missing quantity and every
    row is either accepted or rejected.
    """

    name: str
    broken_when: str


def required_rule(field: str) -> Rule:
    """Build a ``missing_<field>`` rule that rejects null or empty values."""
    return Rule(f"missing_{field}", f"string({field}) = ''")


def _build_violation_sql(rule: Rule) -> str:
    return f"({rule.broken_when}\n) IS NOT FALSE"


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when the row passes all rules."""
    return expr(
        f"NOT ({' OR '.join(_build_violation_sql(rule) for rule in rules) or 'false'})"
    )


def get_violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the violated rules, in the order of ``rules``."""
    violations = [when(expr(_build_violation_sql(rule)), rule.name) for rule in rules]
    return array_except(
        array(*violations).cast("array<string>"), expr("array(string(NULL))")
    )


def explode_rejections(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule name in ``rejection_reason``."""
    return df.select("*", explode(get_violated_rules(rules)).alias("rejection_reason"))


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows, the latter as returned by :func:`explode_rejections`."""
    return df.filter(passes_rules(rules)), explode_rejections(df, rules)


def tag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add an ``accepted`` flag and ``failed_rules``, a comma-separated list of violated rule names."""
    return df.withColumns(
        {
            "accepted": passes_rules(rules),
            "failed_rules": array_join(get_violated_rules(rules), ","),
        }
    )

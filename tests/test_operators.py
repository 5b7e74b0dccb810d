"""Tests that compare the generic operators with brute-force results on random data with nulls, duplicates and skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import sort_rows, collect_sorted, parse_utc
from tillhouse.operators.baskets import frequent_pairs
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.joins import as_of_join, join_aggregate, flag_followed_within
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.ordered import SkewAwareGrouping
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.ranks import rank_distinct_values

KEYS = ["hot"] * 12 + [None, None, "", *"abcdefghijklmnopqrst"]
HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def spread(spark):
    return lambda rows, schema: literal_frame(spark, rows, schema).repartition(3)


def random_timestamp(rng):
    """Return a timestamp near the epoch. Values often tie, or differ by exactly 30 minutes or a microsecond more."""
    return parse_utc("1969-12-31T20:00") + timedelta(
        minutes=10 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sort_rows(rows):
        groups[row[0]].append(row)
    return groups


def test_latest_per_key_deduplicates_and_keeps_all_null_key_rows(spread, random):
    rows = [
        (
            random.choice(KEYS),
            random.choice([None, 1, 2]),
            random.choice([None, "x", "y"]),
        )
        for _ in range(300)
    ]
    groups = group_by_key(rows)
    expected = [(*row, 1) for row in groups.pop(None)] + [
        (*group[-1], len(group)) for group in groups.values()
    ]
    for input_rows in (rows, rows[::-1]):
        df = spread(input_rows, "key string, version int, note string")
        assert collect_sorted(
            get_latest_per_key(df, ["key"], ["version"], count_as="n")
        ) == sort_rows(expected)


def test_composite_keys_compare_column_by_column(spread):
    rows = [
        ("a", "bc", 1),
        ("ab", "c", 2),
        ("a", "bc", 3),
        ("a", None, 4),
        ("a", None, 5),
    ]
    latest_df = get_latest_per_key(
        spread(rows, "x string, y string, version int"), ["x", "y"], ["version"]
    )
    assert collect_sorted(latest_df, "version") == [(2,), (3,), (4,), (5,)]


def test_join_aggregate_is_null_safe(spread):
    df = spread([("a",), (None,), ("",), ("b",)], "key string")
    aggregate_df = spread([("a", 1), (None, 2), ("", 3)], "key string, n int")
    assert collect_sorted(join_aggregate(df, aggregate_df, ["key"], "left")) == [
        (None, 2),
        ("", 3),
        ("a", 1),
        ("b", None),
    ]


@pytest.mark.parametrize("days", [0, 3, 50])
def test_key_range_pruning_keeps_all_matching_rows(spread, random, days):
    lookup_rows = [
        (20 * day + random.randrange(30), random.choice([day] * 99 + [None]))
        for day in [*range(days)] * 2
    ]
    df = spread([(key,) for key in [None, *range(2000)]], "key int")
    pruned_df = prune_by_key_ranges(
        df, spread([*lookup_rows, (None, -1)], "key int, day int"), "key", "day"
    )
    retained_keys = {key for (key,) in collect_sorted(pruned_df)}
    assert {key for key, _ in lookup_rows} <= retained_keys <= set(range(30 * days))


def test_look_back_aggregates_preceding_rows_per_key(spread, random, either_route):
    rows = [
        (random.choice(KEYS), position, random.choice([None] * 6 + [1, 2, 3]))
        for position in range(90)
    ]
    expected = []
    for group in group_by_key(rows).values():
        for position, row in enumerate(group):
            preceding = [value for _, _, value in group[:position] if value is not None]
            expected.append(
                (*row, preceding[-1] if preceding else None, sum(preceding))
            )
    df = spread(rows, "key string, place int, value int")
    value = col("value")
    result_df = SkewAwareGrouping.of(df, "key").look_back(
        df, ["place"], last={"former": value}, sums={"total": value}
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(
    spread, random, either_route
):
    history = [
        (random.choice(KEYS), random.choice([random_timestamp(random)] * 9 + [None]), n)
        for n in range(100)
    ]
    probes = [(random.choice(KEYS), random_timestamp(random)) for _ in range(100)] + [
        ("hot", None)
    ]
    expected = []
    for key, probe_ts in probes:
        matches = sorted(
            (ts, n)
            for right_key, ts, n in history
            if right_key == key and ts and probe_ts and ts <= probe_ts
        )
        expected.append(
            (key, probe_ts, matches[-1][1] if matches else None, len(matches))
        )
    left_df = spread(probes, "key string, at timestamp")
    right_df = spread(history, "key string, time timestamp, n int")
    joined_df = as_of_join(
        left_df, right_df, SkewAwareGrouping.of(left_df, "key"), "at", ["time", "n"]
    )
    assert collect_sorted(joined_df, "key", "at", "match.n", "matches") == sort_rows(
        expected
    )


def test_followed_within_bounds_are_inclusive(spread, random):
    probes, events = (
        [(random.choice(KEYS), random_timestamp(random)) for _ in range(size)]
        for size in (600, 50)
    )
    expected = [
        (
            key,
            probe_ts,
            key is not None
            and any(
                right_key == key and probe_ts <= ts <= probe_ts + HALF_HOUR
                for right_key, ts in events
            ),
        )
        for key, probe_ts in probes
    ]
    left_df = spread(probes, "key string, at timestamp")
    right_df = spread(events, "key string, time timestamp")
    assert collect_sorted(
        flag_followed_within(
            left_df, right_df, ["key"], "at", "time", HALF_HOUR, "followed"
        )
    ) == sort_rows(expected)


def test_ranks_are_exact(spread, random, either_route):
    rows = [(random.choice(KEYS), random.randrange(20)) for _ in range(150)]
    expected = {
        (key, value, group.index((key, value)), group.count((key, value)), len(group))
        for group in group_by_key(rows).values()
        for key, value in group
    }
    ranked_df = rank_distinct_values(
        spread(rows, "key string, value int"), ["key"], "value"
    )
    assert collect_sorted(
        ranked_df, "key", "value", "below", "equal", "total"
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_items", [256, 3])
def test_frequent_pairs_match_brute_force_counts(spread, random, block_items):
    sizes = [30, 20, 20, *(random.randrange(1, 5) for _ in range(60))]
    baskets = [sorted(random.sample(range(30), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        spread(basket_items + basket_items[::5], "basket int, item int"), block_items
    )
    assert collect_sorted(pairs_df) == sort_rows(expected)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spread, random):
    nodes = random.sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    pair_nodes = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *zip(pair_nodes[::2], pair_nodes[1::2]),
    ]
    components = [chain, star, *zip(pair_nodes[::2], pair_nodes[1::2])]
    expected = [
        (node, min(members))
        for members in components
        for node in members
        if node != min(members)
    ]
    assert collect_sorted(
        connected_components(spread(edges + edges[:9], "a int, b int"))
    ) == sort_rows(expected)
    assert collect_sorted(connected_components(spread([], "a int, b int"))) == []


@pytest.mark.parametrize("link_count", [0, 25])
def test_page_rank_matches_power_iteration(spread, random, link_count):
    nodes = ["", *"abcdefghijk"]
    edge_weights = Counter(
        (random.choice(nodes[:8]), random.choice(nodes[1:-1]))
        for _ in range(link_count)
    )
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = Counter()
        for node, score in scores.items():
            targets = {
                target: n
                for (source, target), n in edge_weights.items()
                if source == node
            } or dict.fromkeys(nodes, 1)
            contributions.update(
                {
                    target: score * n / sum(targets.values())
                    for target, n in targets.items()
                }
            )
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    edges_df = spread(
        [(*edge, n) for edge, n in edge_weights.items()],
        "source string, target string, weight bigint",
    )
    ranks_df = page_rank(
        spread([(node,) for node in nodes], "node string"), edges_df, iterations=7
    )
    assert dict(collect_sorted(ranks_df)) == pytest.approx(scores, rel=1e-12)

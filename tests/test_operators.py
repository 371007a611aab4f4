"""Test the generic operators against brute-force implementations on random, skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from courtmart.operators import intervals, joins, keys, ordered, ranking
from tests.support import frame, collect_sorted_rows

SCHEMA = "grp string, place int, value int"


@pytest.fixture
def records():
    rng = random.Random(1)
    values = [None] * 12 + list(range(-2, 9))
    rows = [
        (rng.choice("aaaabc"), position, rng.choice(values)) for position in range(120)
    ]
    long_gap = [
        ("gap", position, 1 if position == 200 else None)
        for position in range(200, 260)
    ]
    return [
        *rows,
        *long_gap,
        ("single", 0, 4),
        ("pair", 0, 1),
        ("pair", 1, 2),
        ("blank", 0, None),
    ]


@pytest.fixture
def values_by_group(records):
    groups = defaultdict(list)
    for group, _, value in records:
        if value is not None:
            groups[group].append(value)
    return groups


@pytest.fixture
def spans():
    rng = random.Random(2)
    starts = [date(2019, 1, 1) + timedelta(rng.randrange(1100)) for _ in range(80)]
    lengths = [1, 2, 9, 30, 30, 60, 420]
    return [
        (rng.choice("aab"), start, start + timedelta(rng.choice(lengths)))
        for start in starts
    ]


def test_forward_fill(spark, records, either_scan):
    expected, latest = [], {}
    for group, position, value in sorted(records, key=lambda record: record[:2]):
        latest[group] = latest.get(group) if value is None else value
        expected.append((group, position, latest[group]))
    filled = ordered.forward_fill(
        frame(spark, SCHEMA, records[::-1]), "value", ["grp"], ["place"]
    )
    assert collect_sorted_rows(filled) == expected


def test_dense_key(spark, either_scan):
    names = ["Ö", "a", "Z", "", "\U0001d538", "Ａ", *map(str, range(300))]
    keyed = ordered.add_dense_key(
        frame(spark, "name string", zip(names)), ["name"], "key"
    )
    assert collect_sorted_rows(keyed, "key", "name") == list(
        enumerate(sorted(names), 1)
    )


def test_ascending_rank(spark, records, values_by_group, either_scan):
    ranked = ordered.add_ascending_rank(
        frame(spark, SCHEMA, records), "value", ["grp"], "rank"
    )
    assert ranked.count() == len(records)
    for group, value, rank in collect_sorted_rows(
        ranked.dropna(), "grp", "value", "rank"
    ):
        assert rank == 1 + sum(other < value for other in values_by_group[group])


def test_summary_with_median(spark, records, values_by_group, either_scan):
    summary = ordered.summary_with_median(
        frame(spark, SCHEMA, records), "value", ["grp"]
    )
    assert collect_sorted_rows(summary) == [
        (group, len(values), sum(values), max(values), statistics.median(values))
        for group, values in sorted(values_by_group.items())
    ]


def test_top_k_pruning_drops_most_rows_and_keeps_max_of_each_top_member(spark):
    large_group = [("many", member, member // 2) for member in range(4000)]
    repeated_member = [("many", -1, 5000 + offset) for offset in range(20)]
    small_group = [("few", 1, 3), ("few", 2, None)]
    df = frame(
        spark,
        "grp string, member int, value int",
        large_group + repeated_member + small_group,
    )
    candidates = set(
        collect_sorted_rows(
            ranking.prune_top_k_candidates(df, ["grp"], "member", ["value"], 4).dropna()
        )
    )
    assert candidates >= {*large_group[-4:], repeated_member[-1], small_group[0]}
    assert len(candidates) < 40


def test_top_k_per_group_keeps_ties(spark, records, values_by_group):
    ranks = {
        (group, position): 1 + sum(other > value for other in values_by_group[group])
        for group, position, value in records
        if value is not None
    }
    top = ranking.top_k_per_group(
        frame(spark, SCHEMA, records), ["grp"], "value", 5, "rank"
    )
    expected = sorted((*key, rank) for key, rank in ranks.items() if rank <= 5)
    assert collect_sorted_rows(top, "grp", "place", "rank") == expected


def test_top_k_groups_compares_exact_means_and_sorts_nulls_last(spark):
    scores = [
        ("b", 0.1),
        ("b", 0.2),
        ("a", 0.15),
        ("a", None),
        ("none", None),
        ("low", -1.0),
    ]
    df = frame(spark, "team string, score double", scores)
    assert collect_sorted_rows(
        ranking.top_k_groups(df, "team", "score", 1), "team"
    ) == [("a",), ("a",)]
    assert ("none",) not in collect_sorted_rows(
        ranking.top_k_groups(df, "team", "score", 3), "team"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, records, how):
    df = frame(spark, SCHEMA, records)
    lookup = frame(
        spark, "value int, word string", [(1, "one"), (1, "uno"), (None, "none")]
    )
    joined = joins.lookup_join(df, lookup, ["value"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup, "value", how), *joined.columns
    )


def test_lookup_join_supports_null_safe_keys_and_rejects_mismatched_key_types(spark):
    df = frame(spark, "key int", [(None,), (1,)])
    assert joins.lookup_join(df, df, ["key"], nulls_match=True).count() == 2
    with pytest.raises(TypeError, match="same types"):
        joins.lookup_join(df, frame(spark, "key long", [(1,)]), ["key"])


def count_spans_per_day(spans):
    """Count the intervals covering each day per group. End dates are exclusive."""
    return Counter(
        (group, start + timedelta(offset))
        for group, start, end in spans
        for offset in range((end - start).days)
    )


def test_merged_intervals_preserve_coverage_without_overlap_or_adjacency(spark, spans):
    spans_df = frame(spark, "grp string, start date, end date", spans)
    merged = collect_sorted_rows(
        intervals.merge_intervals(spans_df, ["grp"], "start", "end")
    )
    assert set(count_spans_per_day(merged)) == set(count_spans_per_day(spans))
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1]
        for prev, curr in zip(merged, merged[1:])
    )


def test_count_open_intervals_per_day(spark, spans):
    spans_df = frame(spark, "grp string, start date, end date", spans)
    actual = collect_sorted_rows(
        intervals.count_open_intervals_per_day(spans_df, ["grp"], "start", "end")
    )
    assert actual == sorted(
        (*key, count) for key, count in count_spans_per_day(spans).items()
    )


def test_calendar_joins(spark, spans):
    periods = [
        ("short", spans[0][2], spans[0][2]),
        ("winter", date(2019, 10, 1), date(2020, 6, 1)),
        ("long", date(2019, 12, 1), date(2021, 2, 1)),
        ("reversed", date(2020, 6, 1), date(2020, 1, 1)),
    ]
    calendar = frame(
        spark, "name string, low date, high date", [*periods, ("open", None, None)]
    )
    spans_df = frame(spark, "grp string, start date, end date", spans)
    pairs = [(span, period) for span in spans for period in periods]

    def get_expected_rows(predicate):
        matching = [pair for pair in pairs if predicate(*pair[0][1:], *pair[1][1:])]
        return sorted((*span, period[0]) for span, period in matching)

    bounds = (F.col("start"), F.col("end"))
    overlaps = intervals.overlap_join(spans_df, bounds, calendar, ("low", "high"))
    assert collect_sorted_rows(overlaps.drop("low", "high")) == get_expected_rows(
        lambda start, end, low, high: max(start, low) <= min(end, high)
    )
    endpoint_matches = intervals.endpoint_join(
        spans_df, ("start", "end"), calendar, ("low", "high")
    )
    assert collect_sorted_rows(
        endpoint_matches.drop("low", "high")
    ) == get_expected_rows(
        lambda start, end, low, high: low <= start <= high or low <= end <= high
    )


def test_position_keys_are_unique_even_outside_bit_packed_range(spark):
    page_ids = [0, 1, -1, 2**41 - 1, 2**41, 2**42, 2**63 - 1]
    positions = [
        (page_id, row) for page_id in page_ids for row in (0, 1, -1, 2**22 - 1, 2**22)
    ]
    keyed = frame(spark, "page_id long, row_idx int", positions).select(
        keys.position_key()
    )
    assert len(set(keyed.collect())) == len(positions)


def test_hash_collision_or_bucket_overflow_raises(spark, monkeypatch):
    keys.check_key_collisions(frame(spark, "key long", zip([-2, -1, 0])), "key")
    with pytest.raises(ValueError, match="key -1"):
        keys.check_key_collisions(frame(spark, "key long", zip([-1, -1, 0])), "key")
    monkeypatch.setattr(keys, "ORDINAL_BITS", 1)
    duplicates_df = frame(spark, "part int, id int", [(0, 0)] * 2)
    with pytest.raises(Exception, match="too many rows"):
        keys.add_partitioned_key(
            duplicates_df, ["part"], ["id"], "key", {0: 2}
        ).collect()


def test_partitioned_keys_are_unique_and_independent_of_other_partitions(spark):
    def add_keys(df):
        sizes = dict(df.groupBy("part").count().collect())
        return keys.add_partitioned_key(df, ["part"], ["id"], "key", sizes)

    df = spark.range(200_000).withColumn("part", F.col("id") % 3)
    full_df = add_keys(df)
    subset_df = add_keys(df.filter("part = 1").repartition(5))
    assert full_df.select("key").distinct().count() == 200_000
    assert subset_df.exceptAll(full_df).isEmpty()


def test_key_ranges_are_disjoint_across_200_seasons(spark):
    labels = [f"{year}_{(year + 1) % 100:02d}" for year in range(1900, 2100)]
    periods = [(label, phase, 0) for label in labels for phase in ("Regular", "Post")]
    df = frame(spark, "season string, season_phase string, id int", periods)
    keyed = keys.add_partitioned_key(df, ["season", "season_phase"], ["id"], "key", {})
    low_bits = keys.BUCKET_BITS + keys.ORDINAL_BITS
    assert len({row.key >> low_bits for row in keyed.collect()}) == len(periods)

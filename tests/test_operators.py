"""Test generic operators against plain Python reference results, using data with one hot key."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from chartlake.operators import membership
from chartlake.operators.frames import literal_table
from chartlake.operators.graphs import connected_components, trace_roots
from chartlake.operators.latest import latest, latest_values, mask_unused_tiebreaker
from chartlake.operators.sequences import SequenceSpec
from chartlake.operators.skew import HotKeys, salted_join
from chartlake.operators.temporal import as_of_join
from chartlake.sources.scratch import materialize
from tests.support import get_physical_plan, values

pytestmark = pytest.mark.usefixtures("as_if_large")

COLUMN_TYPES = {"key": "int", "time": "int", "value": "int"}


def make_skewed_rows(count=600, seed=1):
    rng = Random(seed)
    keys = rng.choices([0, None, *range(1, 40)], [20, 1, *[1] * 39], k=count)
    return [
        (key, time, rng.choice([None, None, 1, 2, 3])) for time, key in enumerate(keys)
    ]


@pytest.fixture
def shuffles_everything(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_latest_ranks_nulls_lowest_and_limits_before_shuffle(spark):
    df = literal_table(
        spark, COLUMN_TYPES, [(1, None, 9), (1, 1, 1), (1, 1, 2), (2, None, None)]
    )
    latest_df = latest(materialize(df), ["key"], ["time", "value"])
    assert "Partial" in next(
        line
        for line in get_physical_plan(latest_df).splitlines()[::-1]
        if "Limit" in line
    )
    assert values(latest_df) == [(1, 1, 2), (2, None, None)]


def test_latest_values_reads_wide_column_only_for_ties(spark):
    rows = [
        (1, 1, "b", 10),
        (1, 1, "a", 20),
        (1, 0, "z", 30),
        (2, 5, "a", None),
        (2, 5, "a", None),
    ]
    df = literal_table(
        spark, {"key": "int", "time": "int", "wide": "string", "n": "int"}, rows
    )
    guarded_df = materialize(df).withColumn(
        "wide",
        F.when(F.col("key") == 1, F.col("wide")).otherwise(F.raise_error("was read")),
    )
    assert values(latest_values(guarded_df, ["key"], ["time", "wide"], ["n"])) == [
        (1, 10),
        (2, None),
    ]


@pytest.mark.parametrize("names", [[["Ann"], ["Ann", None]], [["Ann", None], ["Ann"]]])
def test_latest_values_distinguishes_arrays_with_null_elements(spark, names):
    columns = {"key": "int", "time": "int", "wide": "string", "names": "array<string>"}
    df = literal_table(spark, columns, [(1, 1, "a", names[0]), (1, 1, "b", names[1])])
    assert values(latest_values(df, ["key"], ["time", "wide"], ["names"])) == [
        (1, names[1])
    ]


def test_wide_column_is_masked_unless_it_breaks_a_tie(spark):
    rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")]
    df = literal_table(spark, {"key": "int", "wide": "string"}, rows)
    masked_df = mask_unused_tiebreaker(df, ["key"], "wide")
    assert values(masked_df) == [(1, "a"), (1, "b"), (2, None), (2, None), (3, None)]


def test_flag_keys_scans_wide_table_once(spark):
    wide_df = materialize(literal_table(spark, COLUMN_TYPES, make_skewed_rows()))
    flagged_df = membership.flag_keys(wide_df, spark.range(50).toDF("key"), "found")
    assert get_physical_plan(flagged_df).count("FileScan") == 1


def test_hot_keys_detects_only_skewed_keys(spark):
    assert (
        len(
            HotKeys.of(
                literal_table(spark, COLUMN_TYPES, make_skewed_rows()), ["key"]
            ).tasks
        )
        == 1
    )
    assert not HotKeys.of(spark.range(600), ["id"])
    assert not HotKeys.of(spark.range(0), ["id"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    shuffles_everything, how
):
    df = literal_table(shuffles_everything, COLUMN_TYPES, make_skewed_rows())
    names = [(key, f"name {key}") for key in range(20)]
    lookup_df = literal_table(
        shuffles_everything, {"key": "int", "name": "string"}, names
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))
    partitions = {
        partition
        for key, partition in values(joined_df, "key", F.spark_partition_id())
        if key == 0
    }
    assert len(partitions) >= 4


@pytest.mark.parametrize("limit", [10**6, 0])
def test_semi_and_anti_joins_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(membership, "BROADCAST_BYTES", limit)
    rows, keys = make_skewed_rows(), [0, 3, 5, 99]
    df = literal_table(spark, COLUMN_TYPES, rows)
    keys_df = literal_table(spark, {"key": "int"}, [(key,) for key in keys])
    assert set(values(membership.semi_join_keys(df, keys_df))) == {
        r for r in rows if r[0] in keys
    }
    unmatched_rows = {row for row in rows if row[0] not in keys}
    assert set(values(membership.anti_join_keys(df, keys_df))) == unmatched_rows


@pytest.mark.parametrize("way", ["over", "in_windows", "in_slices"])
def test_sequence_spec_matches_python_reference(shuffles_everything, way):
    rows = make_skewed_rows()
    groups = defaultdict(list)
    expected = []
    for row in rows:
        groups[row[0]].append(row)
    for group in groups.values():
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index] if value]
            following = [value for _, _, value in group[index + 1 :] if value]
            neighbors = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append(
                (
                    row[1],
                    index + 1,
                    len(group),
                    sum(preceding) + (row[2] or 0),
                    *neighbors,
                )
            )

    spec = SequenceSpec(
        ["key"], ["time"], "n", "size", {"sum": "value"}, {"b": "value"}, {"a": "value"}
    )
    result_df = getattr(spec, way)(
        literal_table(shuffles_everything, COLUMN_TYPES, rows)
    )
    assert values(result_df, "time", "n", "size", "sum", "b", "a") == sorted(expected)


def test_sequence_spec_balances_hot_key_across_partitions(shuffles_everything):
    df = shuffles_everything.range(8000).withColumn("key", F.lit(0))
    numbered_df = SequenceSpec(["key"], ["id"], number="n").over(df)
    partition_sizes = Counter(
        partition for _, partition in values(numbered_df, "n", F.spark_partition_id())
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1500


def test_duplicate_rows_are_numbered_consecutively_across_partitions(
    shuffles_everything,
):
    df = shuffles_everything.range(400, numPartitions=8).select(F.lit(1).alias("key"))
    numbered_df = SequenceSpec([], ["key"], number="n").in_slices(df)
    assert values(numbered_df, "n") == [(number,) for number in range(1, 401)]


@pytest.mark.parametrize("totals", [{}, {"sum": "value"}])
def test_few_groups_mode_matches_window_results(shuffles_everything, totals):
    df = literal_table(
        shuffles_everything, COLUMN_TYPES, [*make_skewed_rows(), (None, -1, None)]
    )
    spec = SequenceSpec(["key"], ["time"], "n", "size", totals)
    assert values(spec.in_slices(df, few_groups=True)) == values(spec.in_windows(df))


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_python_reference(shuffles_everything, forward):
    events = [(key, time // 3) for key, time, _ in make_skewed_rows()] + [(0, None)]
    states = {(key, time // 3): time for key, time, _ in make_skewed_rows(seed=2)}

    def find_state(key, time):
        if key is None or time is None:
            return None
        times = sorted(
            ts
            for state_key, ts in states
            if state_key == key and (ts > time) == forward
        )
        return states[key, times[0 if forward else -1]] if times else None

    joined_df = as_of_join(
        literal_table(shuffles_everything, {"key": "int", "time": "int"}, events),
        literal_table(
            shuffles_everything,
            COLUMN_TYPES,
            [(*key_ts, state) for key_ts, state in states.items()],
        ),
        "key",
        "time",
        "value",
        forward,
    )
    assert sorted(values(joined_df), key=str) == sorted(
        ((*e, find_state(*e)) for e in events), key=str
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = Random(3).sample(range(1000), 140)
    chain = nodes[:70]
    star = nodes[70:130]
    cycle = nodes[130:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, max(star)) for leaf in star),
    ]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        (cycle[1], cycle[0]),
        (2000, 2000),
    ]
    components_df = connected_components(
        literal_table(spark, {"a": "int", "b": "int"}, edges)
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert values(components_df) == sorted(expected)


def test_trace_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cyclic = [(100, 101), (101, 102), (102, 100), (103, 102), (104, 104)]
    roots_df = trace_roots(
        literal_table(spark, {"node": "int", "parent": "int"}, chain + cyclic)
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cyclic
    ]
    assert values(roots_df) == expected

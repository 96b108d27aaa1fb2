"""Temporal joins that use a single sorted pass instead of a pairwise range join."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.latest import latest
from chartlake.operators.sequences import SequenceSpec
from chartlake.operators.skew import HotKeys


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    state: str,
    forward: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to the latest ``state`` for its key at or before the event time.

    With ``forward``, match the earliest state strictly after the event time. ``states`` must have
    one row per key and time. Events with a null key, a null time or no match get a null state.
    For ``hot``, see ``SequenceSpec.over``.
    """
    has_key_and_time = F.isnotnull(key) & F.isnotnull(time)
    changes = states.filter(has_key_and_time).select(
        key, time, F.col(state).alias("_state"), F.lit(False).alias("_is_event")
    )
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    fill_kwargs = {"after" if forward else "before": {"_nearest": "_state"}}
    filled = SequenceSpec([key], [time, "_is_event"], **fill_kwargs).over(timeline, hot)
    matched_state = F.when(has_key_and_time, F.col("_nearest"))
    return filled.filter("_is_event").select(
        *events.columns, matched_state.alias(state)
    )


def build_validity_timeline(
    versions: DataFrame,
    key: str,
    tie_break: Sequence[str],
    columns: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Resolve versions that may overlap or have gaps into one state per key and change date.

    Returns the key, ``day`` and ``version``, a struct with ``valid_from`` and the ``columns`` of
    the version effective from that day (all null in a gap). Overlaps are resolved by the latest
    ``valid_from``, then the greatest ``tie_break``. ``hot`` keys are first deduplicated by start
    and end date, so the number of distinct date ranges bounds the rows in a task.
    """
    max_date = F.lit(date.max)
    intervals = versions.withColumn("_until", F.coalesce("valid_to", max_date)).filter(
        F.isnotnull(key) & (F.col("_until") > F.col("valid_from"))
    )
    deduplicate = partial(latest, keys=[key, "valid_from", "_until"], order=tie_break)
    deduplicated = hot.split(intervals, ordinary=lambda rows: rows, hot=deduplicate)

    # Among versions with the same start date, a lower-priority one takes effect only if it ends
    # after all higher-priority ones.
    priority_window = Window.partitionBy(key).orderBy(
        *map(F.desc, ["valid_from", *tie_break])
    )
    bounds = F.struct(-F.unix_date("valid_from"), "_until")
    max_preceding_bounds = F.max(bounds).over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = deduplicated.withColumns(
        {
            "_place": F.row_number().over(priority_window),
            "_is_hidden": bounds <= max_preceding_bounds,
        }
    ).filter("_is_hidden IS NOT TRUE")
    interval_struct = F.struct("_place", "_until", "valid_from", *columns)
    intervals_by_key = ranked.groupBy(key).agg(
        F.sort_array(F.collect_list(interval_struct)).alias("spans")
    )

    def resolve_version_on(day: Column) -> Column:
        active_intervals = F.filter(
            "spans",
            lambda interval: (interval.valid_from <= day) & (day < interval["_until"]),
        )
        return F.struct(day.alias("day"), F.get(active_intervals, 0).alias("holder"))

    change_dates = F.array_remove(
        F.array_union("spans.valid_from", "spans._until"), max_date
    )
    changes = intervals_by_key.select(
        key, F.inline(F.transform(change_dates, resolve_version_on))
    )
    version = F.struct(
        *(F.col("holder")[name].alias(name) for name in ("valid_from", *columns))
    )
    return changes.select(key, "day", version.alias("version"))

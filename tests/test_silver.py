"""Tests for silver SCD2 merges, replay and history repair. All patient data is synthetic."""

from dataclasses import replace
from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from chartlake.config import SilverSpec, TrackingColumns
from chartlake.lakehouse import Lakehouse, SilverTable
from chartlake.operators import scd2
from chartlake.silver.catch_up import (
    catch_up,
    merged_days,
    prepare_pending_days,
    publish_day,
)
from chartlake.silver.merge import MergeStats, merge, prepare_merge
from chartlake.silver.repair import repair_history
from chartlake.silver.replay import backfill, replay_loads, restate
from chartlake.silver.verification import (
    MergeCheckError,
    RowCounts,
    merge_with_verification,
    verify_merge,
)
from chartlake.sources.extracts import Extracts
from chartlake.sources.scratch import materialize
from tests.support import (
    history,
    june,
    make_bronze_row,
    loads,
    count_rows_read,
    table,
    utc,
    values,
    make_version_row,
)

HISTORY_COLUMNS = ("id", "valid_from", "valid_to", "address_city")


@pytest.fixture
def patients(lake):
    return lake.silver("Patient")


@pytest.fixture
def awkward(spark, awkward_dir):
    return Extracts(spark, awkward_dir)


def make_patient_city_batch(spark, day=1, **cities):
    rows = (
        make_bronze_row("Patient", id, day, address_city=city)
        for id, city in cities.items()
    )
    return loads(spark, *rows)


def test_record_hash_skips_nulls_and_missing_columns_and_formats_timestamps_in_utc(
    spark,
):
    schema = {"a": "string", "b": "string", "c": "string", "at": "timestamp"}
    df = table(
        spark, schema, [{"a": "é", "c": "", "at": utc("2025-01-01T00:00:00.120")}]
    )
    (actual_hash,) = df.select(
        scd2.record_hash(df, ["a", "b", "absent", "c", "at"])
    ).first()
    assert actual_hash == md5("é||||2025-01-01 00:00:00.12".encode()).hexdigest()
    with pytest.raises(ValueError, match="none of the columns"):
        scd2.record_hash(df, ["absent"])


def test_merge_handles_new_changed_unchanged_and_rejected_records(spark, patients):
    first_stats = merge(
        patients, make_patient_city_batch(spark, a="Elm", b="Elm", c="Elm"), june(1)
    )
    null_key_df = loads(spark, make_bronze_row("Patient", None))
    second_stats = merge(
        patients,
        make_patient_city_batch(spark, a="Fir", b="Elm", d="Oak").union(null_key_df),
        june(2),
    )
    assert (first_stats, second_stats) == (
        MergeStats(new_records=3),
        MergeStats(1, 1, 1, 1, 1),
    )
    assert values(patients.read(), *HISTORY_COLUMNS) == [
        ("a", june(1), june(2), "Elm"),
        ("a", june(2), None, "Fir"),
        ("b", june(1), None, "Elm"),
        ("c", june(1), None, "Elm"),
        ("d", june(2), None, "Oak"),
    ]
    assert patients.rejects.read().count() == 1


def test_initial_load_is_identical_for_empty_and_missing_tables(spark, lake, patients):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(1))
    empty_table = SilverTable(lake.root / "empty", patients.spec)
    empty_table.create(patients.snapshot().columns)
    merge(empty_table, make_patient_city_batch(spark, a="Elm"), june(1))
    assert values(empty_table.read()) == values(patients.read())


def test_reverted_value_opens_new_version_without_rewriting_closed_versions(
    spark, patients
):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(1))
    merge(patients, make_patient_city_batch(spark, a="Fir"), june(2))
    closed_folders = set(patients.closed_folders(patients.snapshot()))
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(2))
    assert values(patients.read(), *HISTORY_COLUMNS)[1:] == [
        ("a", june(2), june(2), "Fir"),
        ("a", june(2), None, "Elm"),
    ]
    assert closed_folders and closed_folders < set(patients.snapshot().folders)


def test_merge_without_tracked_changes_rewrites_nothing(spark, patients):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(1))
    folders_before = patients.snapshot().folders
    untracked_change = make_bronze_row(
        "Patient", "a", address_city="Elm", address_country="Far"
    )
    assert merge(patients, loads(spark, untracked_change), june(2)) == MergeStats(
        unchanged_records=1
    )
    assert patients.snapshot().folders == folders_before


def test_merge_publishes_closed_and_inserted_rows_atomically(spark, patients):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(1))
    version = patients.snapshot().version
    prepared = prepare_merge(patients, make_patient_city_batch(spark, a="Fir"), june(2))
    assert values(patients.read(), *HISTORY_COLUMNS) == [("a", june(1), None, "Elm")]
    prepared.publish()
    assert (patients.read().count(), patients.snapshot().version) == (2, version + 1)


def test_merge_rejects_history_import_into_non_empty_table(spark, patients):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(1))
    history_df = history(spark, make_version_row("Patient", "b"))
    with pytest.raises(ValueError, match="has rows"):
        merge(patients, make_patient_city_batch(spark, a="Elm"), june(2), history_df)


@pytest.mark.parametrize(("exact", "changed"), [(False, 0), (True, 1)])
def test_only_exact_compare_detects_value_moved_between_columns(
    spark, patients, exact, changed
):
    target = SilverTable(patients.location, replace(patients.spec, exact_compare=exact))
    merge(target, make_patient_city_batch(spark, a="Elm"), june(1))
    moved_value_df = loads(spark, make_bronze_row("Patient", "a", address_state="Elm"))
    assert merge(target, moved_value_df, june(2)).changed_records == changed


def test_merge_uses_key_and_tracking_columns_from_spec(spark, lake):
    tracking_columns = TrackingColumns("mark", "is_live", "since", "till")
    spec = SilverSpec(("id", "gender"), ("address_city",), columns=tracking_columns)
    target = SilverTable(lake.root / "custom", spec)
    for day, city in ((1, "Elm"), (2, "Fir")):
        rows = [
            make_bronze_row("Patient", "a", gender=gender, address_city=city)
            for gender in ("male", None)
        ]
        merge(target, loads(spark, *rows), june(day))
    assert values(target.read(), "is_live", "since", "till") == [
        (False, june(1), june(2)),
        (True, june(2), None),
    ]
    assert target.rejects.read().count() == 2


def test_merge_upserts_into_unversioned_table(spark, lake):
    target = SilverTable(lake.root / "plain", SilverSpec(("id",), versioned=False))
    merge(target, make_patient_city_batch(spark, a="Elm", b="Elm"), june(1))
    merge(target, make_patient_city_batch(spark, a=None, c="Oak"), june(2))
    assert values(target.read(), "id", "address_city", "merge_action") == [
        ("a", None, "replaced"),
        ("b", "Elm", "kept"),
        ("c", "Oak", "inserted"),
    ]


def test_catch_up_matches_daily_merge_after_each_day(lake, patients, awkward):
    patients = SilverTable(
        patients.location, replace(patients.spec, allow_backdating=True)
    )
    daily_table = SilverTable(lake.root / "daily", patients.spec)
    backlog_df = awkward.loads("Patient")
    for target in (patients, daily_table):
        target.overwrite(
            scd2.with_record_hash(awkward.history("Patient"), patients.spec)
        )
    for day, prepared in prepare_pending_days(patients, backlog_df):
        assert values(patients.read()) == values(daily_table.read())
        expected_stats = merge(
            daily_table, backlog_df.filter(F.col("ingestion_date") == str(day)), day
        )
        assert publish_day(day, prepared) == expected_stats
    assert values(patients.read()) == values(daily_table.read())
    assert values(patients.rejects.read()) == values(daily_table.rejects.read())


def test_catch_up_resumes_without_duplicating_days_or_rejects(patients, awkward):
    backlog_df = awkward.loads("Patient")
    pending_days = prepare_pending_days(patients, backlog_df)
    publish_day(*next(pending_days))
    interrupted_day, _ = next(pending_days)
    assert merged_days(patients) == [date(2024, 4, 8)]

    assert min(catch_up(patients, backlog_df)) == interrupted_day
    assert catch_up(patients, backlog_df) == {}
    assert values(patients.read()) == values(replay_loads(backlog_df, patients.spec))
    assert patients.rejects.read().count() == backlog_df.filter("id IS NULL").count()


def test_catch_up_rejects_out_of_order_day(spark, patients):
    catch_up(patients, make_patient_city_batch(spark, 2, a="Elm"))
    with pytest.raises(ValueError, match="restate"):
        catch_up(patients, make_patient_city_batch(spark, 1, a="Fir"))


def test_late_arriving_load_splits_version_without_rewriting_older_history(
    spark, patients
):
    on_time_df = make_patient_city_batch(spark, 1, a="Oak").union(
        make_patient_city_batch(spark, 2, a="Elm", b="Elm")
    )
    on_time_df = on_time_df.union(make_patient_city_batch(spark, 5, a="Elm"))
    late_df = make_patient_city_batch(spark, 4, a="Fir")
    backfill(patients, on_time_df)
    closed_folders = set(patients.closed_folders(patients.snapshot()))
    restate(patients, on_time_df.union(late_df), late_df)
    assert values(patients.read(), *HISTORY_COLUMNS) == [
        ("a", june(1), june(2), "Oak"),
        ("a", june(2), june(4), "Elm"),
        ("a", june(4), june(5), "Fir"),
        ("a", june(5), None, "Elm"),
        ("b", june(2), None, "Elm"),
    ]
    assert closed_folders and closed_folders < set(patients.snapshot().folders)


def test_restate_preserves_versions_with_missing_source_loads(spark, patients):
    history_df = history(
        spark, make_version_row("Patient", "a", june(2), address_city="Oak")
    )
    merge(patients, make_patient_city_batch(spark, 3, a="Elm"), june(6), history_df)
    late_df = make_patient_city_batch(spark, 5, a="Fir")
    restate(patients, late_df, late_df)
    assert values(patients.read(), *HISTORY_COLUMNS) == [
        ("a", june(2), june(3), "Oak"),
        ("a", june(3), june(5), "Elm"),
        ("a", june(5), None, "Fir"),
    ]


def test_repair_is_idempotent_and_allows_subsequent_merges(patients, awkward):
    merge(patients, awkward.loads("Patient"), june(15), awkward.history("Patient"))
    repair_history(patients)
    repaired_rows = values(patients.read().drop("was_repaired"))
    repair_history(patients)
    assert values(patients.read().drop("was_repaired")) == repaired_rows
    assert patients.read().filter("was_repaired").isEmpty()
    merge(
        patients,
        awkward.loads("Patient").withColumn("gender", F.lit("other")),
        june(16),
    )
    assert (
        patients.read()
        .filter("is_current")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_verified_merge_is_published_only_if_changed_keys_match_expected(
    spark, patients
):
    merge(patients, make_patient_city_batch(spark, a="Elm", b="Elm"), june(1))
    expected_keys_df = table(spark, {"id": "string"}, [{"id": "a"}])
    with pytest.raises(MergeCheckError, match="1 keys changed unexpectedly"):
        merge_with_verification(
            patients,
            make_patient_city_batch(spark, a="Fir", b="Fir"),
            june(2),
            expected_keys_df,
        )
    assert patients.read().count() == 2
    _, counts = merge_with_verification(
        patients,
        make_patient_city_batch(spark, a="Fir", b="Elm"),
        june(2),
        expected_keys_df,
    )
    assert counts == RowCounts(2, 0, 2, 1)


def test_noop_merge_fails_verification_when_changes_are_expected(spark, patients):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(1))
    expected_keys_df = table(spark, {"id": "string"}, [{"id": "a"}, {"id": "unknown"}])
    with pytest.raises(MergeCheckError, match="2 are badly versioned"):
        verify_merge(patients.read(), patients.read(), patients.spec, expected_keys_df)


@pytest.fixture
def three_months(spark, patients):
    """Seed ten current patients per month for January to March. Return the February and March files."""
    start_dates = {
        f"{month}-{n}": date(2025, month, 1) for month in (1, 2, 3) for n in range(10)
    }
    rows = (
        make_version_row("Patient", id, start, address_city="Elm")
        for id, start in start_dates.items()
    )
    patients.overwrite(scd2.with_record_hash(history(spark, *rows), patients.spec))
    return {path for path in patients.read().inputFiles() if "2025-01" not in path}


def test_merge_and_restate_rewrite_only_affected_month_partitions(
    spark, patients, three_months
):
    prepared = prepare_merge(
        patients,
        make_patient_city_batch(spark, 2, **{"1-0": "Fir", "2-0": "Elm"}),
        june(2),
    )
    prepared.publish()
    assert prepared.rows_written == 11
    late_df = make_patient_city_batch(spark, 3, **{"1-1": "Oak"})
    restate(patients, late_df, late_df)
    assert three_months < set(patients.read().inputFiles())
    assert patients.read().count() == 32


def test_catch_up_writes_each_row_at_most_twice(spark, patients, three_months):
    backlog_df = make_patient_city_batch(spark, 7, **{"1-0": "Fir"})
    for day in range(1, 7):
        backlog_df = backlog_df.union(
            make_patient_city_batch(spark, day, **{"2-0": "Elm"})
        )
    rows_written = 0
    for day, prepared in prepare_pending_days(patients, backlog_df):
        publish_day(day, prepared)
        rows_written += prepared.rows_written
    assert rows_written == 10 + 1 + 1
    assert three_months < set(patients.read().inputFiles())


def test_backdated_merge_is_rejected(spark, patients):
    merge(patients, make_patient_city_batch(spark, a="Elm"), june(15))
    with pytest.raises(ValueError, match="later version"):
        merge(patients, make_patient_city_batch(spark, a="Fir"), june(10))
    with pytest.raises(ValueError, match="later version"):
        catch_up(patients, make_patient_city_batch(spark, 10, a="Fir"))
    assert values(patients.read(), *HISTORY_COLUMNS) == [("a", june(15), None, "Elm")]


def test_restate_preserves_valid_from_of_unchanged_version(spark, patients):
    merged_df = make_patient_city_batch(spark, 10, a="Elm", b="Elm")
    late_df = make_patient_city_batch(spark, 12, a="Elm")
    late_df = late_df.union(make_patient_city_batch(spark, 8, b="Oak"))
    merge(patients, merged_df, june(15))
    restate(patients, merged_df.union(late_df), late_df)
    assert values(patients.read(), *HISTORY_COLUMNS) == [
        ("a", june(15), None, "Elm"),
        ("b", june(8), june(15), "Oak"),
        ("b", june(15), None, "Elm"),
    ]


def test_retried_merge_does_not_duplicate_rejects(spark, patients):
    null_key_df = loads(
        spark, make_bronze_row("Patient", None), make_bronze_row("Patient", None)
    )
    for day in (1, 2):
        assert merge(patients, null_key_df, june(day)) == MergeStats(rejected_records=2)
    assert patients.rejects.read().count() == 2


def test_crash_between_feed_and_table_commits_does_not_duplicate_feed_rows(
    spark, patients, monkeypatch
):
    backlog_df = make_patient_city_batch(spark, 1, a="Elm").union(
        make_patient_city_batch(spark, 2, a="Fir")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(patients, "publish", lambda *args: 1 / 0)
        catch_up(patients, backlog_df, with_feed=True)
    catch_up(patients, backlog_df, with_feed=True)
    assert values(
        patients.feed.read(), "merge_date", "change_type", "address_city"
    ) == [
        (june(1), "new", "Elm"),
        (june(2), "changed", "Fir"),
        (june(2), "closed", "Elm"),
    ]


def test_change_feed_reads_only_the_rows_it_emits(spark, lake, patients):
    history_df = history(
        spark, *(make_version_row("Patient", f"p{n}") for n in range(100))
    )
    backlog_df = materialize(
        make_patient_city_batch(spark, 1, p0="Fir", q="Elm").union(
            make_patient_city_batch(spark, 2, p0="Oak")
        )
    )
    baseline_table = SilverTable(lake.root / "plain", patients.spec)
    for target in (patients, baseline_table):
        target.overwrite(scd2.with_record_hash(history_df, patients.spec))
    reads_with_feed = count_rows_read(
        spark, lambda: catch_up(patients, backlog_df, with_feed=True)
    )
    reads_without_feed = count_rows_read(
        spark, lambda: catch_up(baseline_table, backlog_df)
    )
    assert reads_with_feed - reads_without_feed == patients.feed.read().count() == 5


def test_unchanged_rows_are_not_rescanned_after_classification(spark, patients):
    """Allow three scans of the loads (days, rows, rejects) and three of the table (hashes, folders, rewrite)."""
    cities = {f"p{n}": "Elm" for n in range(100)}
    patients.overwrite(
        scd2.open_versions(
            make_patient_city_batch(spark, **cities), patients.spec, june(1)
        )
    )
    backlog_df = materialize(
        make_patient_city_batch(spark, 2, **cities | {"p0": "Fir"})
    )
    assert (
        count_rows_read(spark, lambda: catch_up(patients, backlog_df)) // len(cities)
        <= 3 + 3
    )


def test_change_feed_handles_seeded_table_with_duplicates_and_null_keys(spark):
    patients = Lakehouse.sandbox(spark, "seeded_feed").silver("Patient")
    history_df = history(
        spark,
        *[make_version_row("Patient", "a", address_city="Elm")] * 2,
        make_version_row("Patient", "a", valid_to=june(1), address_city="Ash"),
        make_version_row("Patient", "b", valid_to=june(2), address_city="Ash"),
        make_version_row("Patient", "c", address_city="Elm"),
        make_version_row("Patient", None),
    )
    history_df = scd2.with_record_hash(history_df, patients.spec)
    patients.create(dict(history_df.dtypes))
    history_df.write.insertInto(patients.sql_name)
    backlog_df = (
        make_patient_city_batch(spark, 1, a="Fir", b=None, c="Elm")
        .union(make_patient_city_batch(spark, 2, a="Fir", b="Oak", c="Oak"))
        .union(loads(spark, *[make_bronze_row("Patient", None, 3)] * 2))
        .union(
            loads(spark, *[make_bronze_row("Patient", "a", 4, address_city="Elm")] * 2)
        )
    )
    assert catch_up(patients, backlog_df, with_feed=True) == {
        june(1): MergeStats(1, 1, 1, 0, 2),
        june(2): MergeStats(0, 2, 1, 0, 2),
        june(3): MergeStats(rejected_records=2),
        june(4): MergeStats(changed_records=1, closed_versions=1),
    }
    feed_df = patients.feed.read()
    assert values(
        feed_df, "merge_date", "id", "change_type", "address_city", "valid_to"
    ) == [
        (june(1), "a", "changed", "Fir", None),
        (june(1), "a", "closed", "Elm", june(1)),
        (june(1), "a", "closed", "Elm", june(1)),
        (june(1), "b", "new", None, None),
        (june(2), "b", "changed", "Oak", None),
        (june(2), "b", "closed", None, june(2)),
        (june(2), "c", "changed", "Oak", None),
        (june(2), "c", "closed", "Elm", june(2)),
        (june(4), "a", "changed", "Elm", None),
        (june(4), "a", "closed", "Fir", june(4)),
    ]
    assert (patients.read().count(), patients.rejects.read().count()) == (6 + 5, 2)


def test_backlog_with_only_null_keys_produces_empty_change_feed(spark, patients):
    null_key_df = materialize(loads(spark, make_bronze_row("Patient", None)))
    assert catch_up(patients, null_key_df, with_feed=True) == {
        june(1): MergeStats(rejected_records=1)
    }
    assert patients.feed.read().isEmpty() and patients.read().isEmpty()

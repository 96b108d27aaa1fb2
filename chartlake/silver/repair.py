"""Repair SCD2 histories corrupted by interrupted or repeated merges."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.lakehouse import SilverTable
from chartlake.operators import scd2
from chartlake.session import run_concurrently
from chartlake.silver.merge import set_aside
from chartlake.versions import hot_ids, deduplicate_and_number_versions


def repair_version_chains(history: DataFrame) -> DataFrame:
    """Make the versions of each non-null id contiguous, with only the last marked current.

    Duplicates are removed and each version ends where the next begins. ``was_repaired`` flags
    versions that were duplicated or had an incorrect ``valid_to`` or ``is_current``.
    """
    input_df = history.drop("version_number", "was_repaired")
    versions_df = deduplicate_and_number_versions(
        input_df, hot_ids(input_df), after={"next_start": "valid_from"}
    )
    is_last = F.isnull("next_start")
    was_valid = (
        (F.col("copies") == 1)
        & F.equal_null("valid_to", "next_start")
        & (F.col("is_current") == is_last)
    )
    repairs = {
        "is_current": is_last,
        "valid_to": F.col("next_start"),
        "was_repaired": ~was_valid,
    }
    return versions_df.withColumns(repairs).select(
        *input_df.columns, "version_number", "was_repaired"
    )


def repair_history(table: SilverTable, history: DataFrame | None = None) -> int:
    """Overwrite the table with a repaired copy of its own rows, or of ``history`` if given.

    Rows with a null id are written to the rejects table before they are removed. Returns the
    number of versions.
    """
    base = table.snapshot()
    history = table.scan(base.columns, base.folders) if history is None else history
    staged, _ = run_concurrently(
        table.spark,
        partial(
            table.stage,
            scd2.with_record_hash(repair_version_chains(history), table.spec),
        ),
        partial(set_aside, table, history),
    )
    table.publish(base, [staged], replacing=base.folders)
    return staged.row_count

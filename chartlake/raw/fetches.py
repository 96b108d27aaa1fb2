"""Validate and summarize paginated fetches from their API responses.

A fetch is identified by site, run and resource type. Its pages are accepted in order until the
first missing, failed or empty page. If an offset has several responses, the latest is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.config import Paging
from chartlake.functions.times import utc_date, utc_digits
from chartlake.operators.latest import latest
from chartlake.raw.pages import with_parsed_entries

RUN_KEYS = ("site_id", "run_id")
FETCH_KEYS = (*RUN_KEYS, "resource_type")


def validate_pages(responses: DataFrame, paging: Paging) -> DataFrame:
    """Return the latest response per fetch and page, with ``failure`` and ``is_accepted`` columns.

    Responses with invalid offsets are grouped into one row with a null ``page_number``. Bodies are
    validated map-side and never shuffled, and retries are deduplicated before repartitioning by
    run. ``run_ended_at`` is the timestamp of the last response in the entire run.
    """
    offset = F.col("page_offset")
    status = F.col("http_status")
    last_offset = paging.page_size * (paging.max_pages - 1)
    is_valid_offset = offset.between(0, last_offset) & (offset % paging.page_size == 0)
    page_number = F.when(is_valid_offset, (offset / paging.page_size).cast("int") + 1)
    failure_reason = (
        F.when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(~F.col("is_readable"), "bad_json")
        .when(F.col("entry_count") == 0, "no_entries")
    )
    pages = (
        with_parsed_entries(
            responses, F.when(is_valid_offset & (status == 200), F.col("body"))
        )
        .groupBy(*FETCH_KEYS, page_number.alias("page_number"))
        .agg(
            F.max(
                F.struct("response_id", failure_reason.alias("failure"), "entry_count")
            ).alias("last"),
            F.count("*").alias("responses"),
            F.max("received_at").alias("ended_at"),
        )
    )

    # A page is accepted if it and all preceding pages are present and valid.
    is_valid_page = F.isnotnull("page_number") & F.isnull("last.failure")
    running_valid_count = F.count_if(is_valid_page).over(
        Window.partitionBy(*FETCH_KEYS).orderBy("page_number")
    )
    return pages.repartition(*RUN_KEYS).select(
        *FETCH_KEYS,
        "page_number",
        "last.*",
        "responses",
        running_valid_count.eqNullSafe(F.col("page_number")).alias("is_accepted"),
        F.max("ended_at").over(Window.partitionBy(*RUN_KEYS)).alias("run_ended_at"),
    )


def summarise_fetches(validated_pages: DataFrame, paging: Paging) -> DataFrame:
    """Return one row per fetch with its page, entry and response counts and its stop reason."""
    is_accepted = F.col("is_accepted")
    rejection = F.when(
        F.isnotnull("page_number") & ~is_accepted, F.struct("page_number", "failure")
    )
    pages_fetched = F.count_if(is_accepted)
    first_rejection = F.min(rejection)
    stop_reason = (
        F.when(pages_fetched == paging.max_pages, "max_pages")
        .when(
            first_rejection["page_number"] == pages_fetched + 1,
            first_rejection["failure"],
        )
        .otherwise("absent")
    )
    return validated_pages.groupBy(*FETCH_KEYS).agg(
        pages_fetched.cast("int").alias("pages_fetched"),
        F.sum(F.when(is_accepted, F.col("entry_count")).otherwise(0)).alias(
            "entries_fetched"
        ),
        stop_reason.alias("stop_reason"),
        F.sum("responses").alias("responses"),
    )


def select_accepted_pages(validated_pages: DataFrame) -> DataFrame:
    """Return accepted responses with their raw file paths, keeping the latest run per path."""
    partition_date = utc_date("run_ended_at").cast("string")
    path = F.format_string(
        "site_%d/raw/%s/%s/page_%d.json",
        "site_id",
        F.lower("resource_type"),
        partition_date,
        "page_number",
    )
    accepted_pages = validated_pages.filter("is_accepted").select(
        path.alias("file_path"),
        *FETCH_KEYS,
        partition_date.alias("partition_date"),
        "page_number",
        "response_id",
        "entry_count",
    )
    return latest(accepted_pages, ["file_path"], ["run_id", "response_id"])


def build_run_log_rows(
    validated_pages: DataFrame, resources: Sequence[str]
) -> DataFrame:
    """Build one log row per run and resource type, with a count of 0 for types not fetched."""
    accepted_type = F.when(F.col("is_accepted"), F.col("resource_type"))
    entry_counts = (
        F.sum(
            F.when(accepted_type == resource, F.col("entry_count")).otherwise(0)
        ).alias(resource)
        for resource in resources
    )
    runs = validated_pages.groupBy(*RUN_KEYS).agg(
        F.max("run_ended_at").alias("logged_at"), *entry_counts
    )
    return runs.unpivot("logged_at", list(resources), "resource", "entries").select(
        F.concat_ws("_", F.lit("raw"), "resource", utc_digits("logged_at")).alias(
            "log_id"
        ),
        F.lit("raw_ingestion").alias("job_name"),
        "resource",
        F.lit("raw").alias("layer"),
        "logged_at",
        F.lit("SUCCESS").alias("status"),
        F.col("entries").cast("int").alias("record_count"),
    )

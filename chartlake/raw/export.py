"""Export current silver resources as paginated bundles."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.config import Paging
from chartlake.operators.frames import conform_to_schema, union_labelled
from chartlake.operators.latest import latest
from chartlake.operators.sequences import SequenceSpec, top_n_rows
from chartlake.raw.pages import with_parsed_entries
from chartlake.schemas import LANDED_PAGES_SCHEMA
from chartlake.sources.location import Location
from chartlake.sources.tables import Table
from chartlake.versions import CURRENT_ROW_PREDICATE, VERSION_ORDER, current_ids

# A bundle is serialized as prefix + page number + infix + entries + suffix.
_BUNDLE_PREFIX = '{"resourceType":"Bundle","id":"page-'
_BUNDLE_INFIX = '","type":"collection","entry":['
_BUNDLE_SUFFIX = "]}"


def first_pages(history: DataFrame, paging: Paging) -> DataFrame:
    """Return the current IDs one ingestion run would fetch, in ID order, with page positions."""
    page_size = paging.page_size
    index = F.col("place") - 1
    return top_n_rows(
        current_ids(history), ["id"], page_size * paging.max_pages, "place"
    ).select(
        "id",
        ((index / page_size).cast("int") + 1).alias("page_number"),
        (index - index % page_size).alias("page_offset"),
        (index % page_size).alias("entry_index"),
    )


def build_bundle_pages(histories: Mapping[str, DataFrame], page_size: int) -> DataFrame:
    """Paginate current resources into single-line JSON ``bundle`` pages, per type in ID order.

    Only the IDs go through the global sort; the JSON payload is joined back afterwards.
    """
    join_keys = ["id", "resource_type"]
    current_rows = union_labelled(
        histories,
        lambda rows: rows.filter(CURRENT_ROW_PREDICATE).select("id", *VERSION_ORDER),
    )
    numbered_ids = SequenceSpec(["resource_type"], ["id"], number="place").in_slices(
        current_rows.select(*join_keys).distinct(), few_groups=True
    )
    entries = (
        latest(current_rows, join_keys, VERSION_ORDER)
        .join(numbered_ids, join_keys)
        .withColumn("text", _bundle_entry_json())
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", "text")))
    pages = entries.groupBy(
        F.ceil(F.col("place") / page_size).alias("number"), "resource_type"
    )
    entries_json = F.array_join("entries.text", ",")
    bundle = F.concat(
        F.lit(_BUNDLE_PREFIX),
        "number",
        F.lit(_BUNDLE_INFIX),
        entries_json,
        F.lit(_BUNDLE_SUFFIX),
    )
    return pages.agg(sorted_entries.alias("entries")).select(
        "resource_type", bundle.alias("bundle")
    )


def get_export_table(location: Location) -> Table:
    """Return the export table: text files with one page per line, partitioned by resource type."""
    return Table(location, ["resource_type"], file_format="text")


def build_export_manifest(bundles: DataFrame) -> DataFrame:
    """Return the page number, entry count and ID range of each exported page."""
    first_id, last_id = (
        F.substr(
            F.try_element_at("entries.fullUrl", F.lit(index)),
            F.length("resource_type") + 2,
        )
        for index in (1, -1)
    )
    return with_parsed_entries(bundles, "bundle").select(
        "resource_type",
        _page_number().alias("page_number"),
        "entry_count",
        first_id.alias("first_id"),
        last_id.alias("last_id"),
    )


def to_landed_pages(bundles: DataFrame, partition_date: date) -> DataFrame:
    """Convert exported bundles to landed pages dated ``partition_date``, for the bronze load."""
    path = F.format_string(
        f"export/raw/%s/{partition_date}/page_%d.json",
        F.lower("resource_type"),
        _page_number(),
    )
    return conform_to_schema(
        bundles.select(path, "bundle").toDF("file_path", "content"), LANDED_PAGES_SCHEMA
    )


def _bundle_entry_json() -> Column:
    """Serialize a resource as a single-line bundle entry.

    Literal line breaks in JSON can only be whitespace, so replacing them with spaces is safe.
    """
    full_url_json = F.to_json(
        F.struct(F.concat_ws("/", "resource_type", "id").alias("fullUrl"))
    )
    raw_json = F.col("raw_json")
    has_line_breaks = raw_json.contains("\n") | raw_json.contains("\r")
    single_line_json = F.when(
        has_line_breaks, F.translate(raw_json, "\n\r", "  ")
    ).otherwise(raw_json)
    return F.concat(
        F.rtrim(full_url_json, F.lit("}")),
        F.lit(',"resource":'),
        single_line_json,
        F.lit("}"),
    )


def _page_number() -> Column:
    return F.replace(
        F.substring_index("bundle", _BUNDLE_INFIX, 1), F.lit(_BUNDLE_PREFIX)
    ).cast("bigint")

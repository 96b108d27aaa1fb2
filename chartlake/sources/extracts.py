"""Readers for the Parquet extracts, one per table, that the built-in queries take as input."""

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.schemas import RESOURCE_TYPES, Columns
from chartlake.sources.location import Location

EXTRACT_SCHEMAS: dict[str, Columns] = {
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "landed_pages": schemas.LANDED_PAGES_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
    **{f"{name.lower()}_loads": schemas.load_columns(name) for name in RESOURCE_TYPES},
    **{
        f"{name.lower()}_history": schemas.history_columns(name)
        for name in RESOURCE_TYPES
    },
    **{
        f"{name.lower()}_legacy": schemas.history_columns(name)
        for name in RESOURCE_TYPES
    },
}


class Extracts:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas to avoid a schema inference job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def stored_columns(self, table: str) -> Columns:
        """Return the actual schema of an extract, inferred from its files."""
        return dict(self.spark.read.parquet(self.location(table).path).dtypes)

    def api_responses(self) -> DataFrame:
        """Read the API responses, one row per response to a page request."""
        return self.read("api_responses")

    def landed_pages(self) -> DataFrame:
        """Read the landed pages, one row per file in the raw folders."""
        return self.read("landed_pages")

    def run_log(self) -> DataFrame:
        """Read the run log, one row per previous ingestion run and resource type."""
        return self.read("run_log")

    def loads(self, resource: str) -> DataFrame:
        """Read the bronze rows that have not been merged yet."""
        return self.read(f"{resource.lower()}_loads")

    def history(self, resource: str) -> DataFrame:
        """Read the version history produced by previous merges."""
        return self.read(f"{resource.lower()}_history")

    def legacy(self, resource: str) -> DataFrame:
        """Read a legacy system's history, whose flattened columns may not match the raw JSON."""
        return self.read(f"{resource.lower()}_legacy")

    def all_loads(self) -> dict[str, DataFrame]:
        return {resource: self.loads(resource) for resource in RESOURCE_TYPES}

    def histories(self, *resources: str) -> dict[str, DataFrame]:
        """Read the history of each given resource type, defaulting to all four."""
        return {
            resource: self.history(resource) for resource in resources or RESOURCE_TYPES
        }

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(EXTRACT_SCHEMAS[table]))
        return reader.parquet(self.location(table).path)

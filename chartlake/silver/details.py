"""Child tables for the arrays in a resource's JSON, since flattened columns keep only one element."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.lakehouse import Lakehouse
from chartlake.operators.frames import conform_to_schema, union_all
from chartlake.session import map_concurrently
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import Table
from chartlake.versions import current_records

_CODEABLE_CONCEPT_TYPE = "struct<coding: array<struct<code: string, display: string>>>"
_PARSE_SCHEMAS = {
    "Patient": (
        "name array<struct<family: string, given: array<string>>>, "
        "address array<struct<city: string, state: string, country: string>>, "
        "identifier array<struct<value: string>>"
    ),
    "Observation": f"code {_CODEABLE_CONCEPT_TYPE}",
    "Condition": f"code {_CODEABLE_CONCEPT_TYPE}, clinicalStatus struct<coding: array<struct<code: string>>>",
}

_ELEMENT_KEYS = ("resource_type", "id", "list_name", "element_index")


class _ListField(NamedTuple):
    resource: str
    path: str


_DETAIL_TABLES = {
    "names": [_ListField("Patient", "name")],
    "addresses": [_ListField("Patient", "address")],
    "identifiers": [_ListField("Patient", "identifier")],
    "codings": [
        _ListField("Observation", "code.coding"),
        _ListField("Condition", "code.coding"),
        _ListField("Condition", "clinicalStatus.coding"),
    ],
}


def build_detail_tables(
    lake: Lakehouse, histories: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Write one row per non-null array element in each id's latest current record.

    Each resource's JSON is parsed once and reused across all of its detail tables.
    """

    def parse_arrays(resource: str) -> DataFrame:
        arrays = F.from_json("raw_json", _PARSE_SCHEMAS[resource])
        return materialize(current_records(histories[resource], lists=arrays))

    def explode_array(resource: str, path: str) -> DataFrame:
        exploded = F.posexplode(f"lists.{path}")
        df = parsed[resource].select(F.lit(resource), "id", F.lit(path), exploded)
        return (
            df.toDF(*_ELEMENT_KEYS, "element")
            .dropna()
            .select(*_ELEMENT_KEYS, "element.*")
        )

    def write_table(name: str) -> Table:
        table = Table(
            lake.folder("silver") / name, sql_name=lake.sql_name(f"silver_{name}")
        )
        first, *rest = (explode_array(*source) for source in _DETAIL_TABLES[name])
        table.overwrite(
            union_all(
                [first, *(conform_to_schema(df, dict(first.dtypes)) for df in rest)]
            )
        )
        return table

    parsed = map_concurrently(lake.spark, parse_arrays, _PARSE_SCHEMAS)
    return map_concurrently(lake.spark, write_table, _DETAIL_TABLES)


def unpivot_details(details: DataFrame) -> DataFrame:
    """Unpivot a detail table to one row per non-null value, with its index within array fields."""

    def as_array(name: str, dtype: str) -> Column:
        return (F.col(name) if dtype.startswith("array") else F.array(name)).alias(name)

    fields = [
        as_array(name, dtype)
        for name, dtype in details.dtypes
        if name not in _ELEMENT_KEYS
    ]
    unpivoted = details.select(*_ELEMENT_KEYS, *fields).unpivot(
        list(_ELEMENT_KEYS), None, "field_name", "values"
    )
    values = F.posexplode("values").alias("value_index", "field_value")
    return unpivoted.select(*_ELEMENT_KEYS, "field_name", values).filter(
        "field_value IS NOT NULL"
    )

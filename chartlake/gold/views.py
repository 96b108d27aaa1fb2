"""The five gold reporting views.

The views are defined in SQL so that they can be stored in the catalog and reflect later merges.
They count current rows as stored, including duplicates and null ids, and compare strings exactly.
"""

from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import DataFrame

from chartlake.functions.quantities import DECIMAL_PATTERN
from chartlake.functions.times import BIRTH_DATE_PATTERN, SECONDS_PER_DAY
from chartlake.lakehouse import Lakehouse
from chartlake.schemas import RESOURCE_TYPES
from chartlake.session import map_concurrently

# In the SQL templates, placeholders such as {Patient} are silver tables and {year} is the reporting
# year. The remaining placeholders are constants shared with the column functions.
_SQL_PARAMS = {
    "birth_date_pattern": BIRTH_DATE_PATTERN,
    "decimal_pattern": DECIMAL_PATTERN,
    "seconds_per_day": SECONDS_PER_DAY,
}

PATIENT_DEMOGRAPHICS = """
    SELECT id AS patient_id, name_family, get(name_given, 0) AS first_name, gender, birth_date,
           CASE WHEN birth_date RLIKE r'{birth_date_pattern}'
                THEN {year} - year(try_cast(birth_date AS date)) END AS age,
           address_city, address_state, address_country
    FROM {Patient}
    WHERE is_current"""

ENCOUNTER_SUMMARY = """
    SELECT id AS encounter_id, status, class_code, class_display, subject_reference,
           get(split(subject_reference, '/', 3), 1) AS patient_id,
           period_start, period_end,
           int(floor(unix_seconds(period_end) / {seconds_per_day})
               - floor(unix_seconds(period_start) / {seconds_per_day})) AS duration_days
    FROM {Encounter}
    WHERE is_current"""

# Encounters, including closed versions, are pre-aggregated to one row per patient so that
# patients with many encounters do not skew the join.
PATIENT_ENCOUNTER_FACTS = """
    WITH patients AS (
        SELECT DISTINCT id AS patient_id, name_family, gender, birth_date
        FROM {Patient}
        WHERE is_current
    ), visits AS (
        SELECT substr(subject_reference, length('Patient/') + 1) AS patient_id,
               count(DISTINCT id) AS encounters,
               min(period_start) AS first_encounter,
               max(period_start) AS last_encounter
        FROM {Encounter}
        WHERE startswith(subject_reference, 'Patient/')
        GROUP BY subject_reference
    )
    SELECT patient_id, name_family, gender, birth_date,
           coalesce(encounters, 0) AS total_encounters, first_encounter, last_encounter
    FROM patients LEFT JOIN visits USING (patient_id)"""

OBSERVATION_SUMMARY = """
    WITH readings AS (
        SELECT code_code, code_display, value_unit, subject_reference,
               CASE WHEN value_quantity RLIKE r'{decimal_pattern}'
                     AND abs(try_cast(value_quantity AS double)) < double('Infinity')
                    THEN try_cast(value_quantity AS double) END AS number
        FROM {Observation}
        WHERE is_current AND value_quantity IS NOT NULL
    )
    SELECT code_code, code_display, value_unit,
           count(*) AS observation_count,
           count(DISTINCT subject_reference) AS unique_patients,
           avg(number) AS avg_value, min(number) AS min_value, max(number) AS max_value
    FROM readings
    GROUP BY ALL"""

CONDITION_ANALYSIS = """
    SELECT code_code, code_display, clinical_status,
           count(*) AS condition_count,
           count(DISTINCT subject_reference) AS unique_patients
    FROM {Condition}
    WHERE is_current
    GROUP BY ALL"""

VIEWS = {
    "gold_patient_demographics": PATIENT_DEMOGRAPHICS,
    "gold_encounter_summary": ENCOUNTER_SUMMARY,
    "gold_patient_encounter_facts": PATIENT_ENCOUNTER_FACTS,
    "gold_observation_summary": OBSERVATION_SUMMARY,
    "gold_condition_analysis": CONDITION_ANALYSIS,
}


def get_required_resources(*views: str) -> list[str]:
    """Return the resource types whose silver tables the given views depend on."""
    fields = {
        field for view in views for _, field, _, _ in Formatter().parse(VIEWS[view])
    }
    return [resource for resource in RESOURCE_TYPES if resource in fields]


def publish_views(
    lake: Lakehouse, year: int | None = None, views: Iterable[str] | None = None
) -> list[str]:
    """Create or replace views in the lakehouse's schema and return their unqualified names.

    Defaults to all views whose required resource types are configured. Ages are computed as of
    ``year``, or as of the current year at query time if ``year`` is omitted.
    """
    if not lake.config.schema:
        raise ValueError("views need a catalog schema in the configuration")
    if views is None:
        views = [
            view
            for view in VIEWS
            if set(get_required_resources(view)) <= set(lake.config.resources)
        ]
    tables = {
        resource: _build_silver_source_sql(lake, resource)
        for resource in RESOURCE_TYPES
    }

    def publish_view(view: str) -> None:
        query = VIEWS[view].format(
            year=year or "year(current_date())", **tables, **_SQL_PARAMS
        )
        lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.sql_name(view)} AS {query}")

    return list(map_concurrently(lake.spark, publish_view, views))


def read_view(lake: Lakehouse, view: str) -> DataFrame:
    return lake.spark.table(lake.sql_name(view))


def evaluate_view(
    view: str, silver_dfs: Mapping[str, DataFrame], year: int
) -> DataFrame:
    """Run a view's query against DataFrames with the silver schema, keyed by resource type."""
    tables = {
        resource: silver_dfs[resource] for resource in get_required_resources(view)
    }
    spark = next(iter(tables.values())).sparkSession
    placeholders = {resource: f"{{{resource}}}" for resource in tables}
    return spark.sql(
        VIEWS[view].format(year=year, **placeholders, **_SQL_PARAMS), **tables
    )


def _build_silver_source_sql(lake: Lakehouse, resource: str) -> str:
    """Return a SQL relation for a silver table that exposes its current flag as ``is_current``."""
    table = lake.silver(resource)
    current_flag = table.spec.columns.is_current if table.spec.versioned else "true"
    if current_flag == "is_current":
        return table.sql_name
    return f"(SELECT *, {current_flag} AS is_current FROM {table.sql_name})"

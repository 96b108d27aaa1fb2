"""Parse and build references between resources, formatted as ``<type>/<id>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_reference_id(column: str, resource: str) -> Column:
    """Extract the id from a reference of the exact form ``<resource>/<id>``, or return null."""
    prefix = f"{resource}/"
    return F.when(
        F.col(column).startswith(prefix), F.substr(column, F.lit(len(prefix) + 1))
    )


def subject_id() -> Column:
    """Return the patient id referenced by an encounter, observation or condition."""
    return parse_reference_id("subject_reference", "Patient")


def patient_reference() -> Column:
    """Build the ``subject_reference`` value that other resources use to refer to a patient."""
    return F.concat(F.lit("Patient/"), "id")


def extract_json_reference(field: str) -> Column:
    """Extract the reference from a top-level field of ``raw_json``, such as ``partOf``."""
    return F.from_json("raw_json", f"{field} struct<reference: string>")[field][
        "reference"
    ]

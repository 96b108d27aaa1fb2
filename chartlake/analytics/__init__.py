"""Clinical analytics over the silver history tables.

Unlike the gold views, most of these deduplicate by id, keeping the latest current row. Facts are
aggregated per patient before joining to the patient table to limit skew, because a monitored or
placeholder patient can account for a large share of a table.
"""

"""Scalar column expressions for the clinical data model.

All of them tolerate invalid values, run in the JVM and are independent of the session time zone.
"""

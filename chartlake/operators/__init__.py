"""Generic DataFrame operators, independent of resource types and storage layout.

All operators assume the data may be skewed, with one key holding a large share of the rows.
"""

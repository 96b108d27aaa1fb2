"""Structured Streaming jobs that keep tables up to date as data arrives.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. By default
it processes the available data and stops; pass ``every="5 minutes"`` to keep it running. Results
do not depend on batch sizes, arrival order or restarts, and late data is never dropped.
"""

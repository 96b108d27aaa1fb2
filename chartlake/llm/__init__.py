"""Text corpus preparation for language model training: filtering, deduplication and packing.

Nothing else in the library imports this package. It requires the ``llm`` extra.
"""

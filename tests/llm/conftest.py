import pytest

from chartlake.llm import shards


@pytest.fixture
def many_shards(monkeypatch):
    """Force several shards per task, so that the same key appears in many shards."""
    monkeypatch.setattr(shards, "LEAST_SHARD_BYTES", 1)
    monkeypatch.setattr(shards, "SHARD_BYTES", 500)

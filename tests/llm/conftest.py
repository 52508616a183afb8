import pytest

from wickline.llm import parcels


@pytest.fixture(autouse=True)
def few_tasks(settings, monkeypatch):
    """Use three shards and partitions: the same coverage as one per core, but faster."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )
    monkeypatch.setattr(parcels, "shard_count", lambda spark, entries: 3)

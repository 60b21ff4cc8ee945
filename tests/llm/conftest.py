from __future__ import annotations

import pytest

from linkgauge.llm import packs, tasks


@pytest.fixture
def tiny_shards(spark, monkeypatch):
    """Lower the batch size and fan-out so a few texts span many batches, shards and stages, like a large corpus."""
    monkeypatch.setattr(tasks, "BATCH_BYTES", 2_000)
    monkeypatch.setattr(packs, "FAN_OUT", 3)
    spark.conf.unset(tasks.ARROW_BATCH_BYTES_SETTING)
    yield
    spark.conf.unset(tasks.ARROW_BATCH_BYTES_SETTING)

"""Consumed source files of a stream move to the archive."""

from __future__ import annotations

import tempfile
from pathlib import Path

from retailflow.sources import tables
from retailflow.streaming.orders_stream import app_orders_stream_flatten


def test_files_of_earlier_drops_are_archived(spark, base):
    root = tempfile.mkdtemp(prefix="archive-")
    docs = tables.read_table(spark, base, "app_orders").limit(60)
    for drop in range(3):
        docs.coalesce(1).write.json(f"{root}/landing/drop{drop}")
        out = app_orders_stream_flatten(spark, f"{root}/landing", f"{root}/archive", f"{root}/sink", f"{root}/checkpoint")
    archived = sorted(p.parent.name for p in Path(root, "archive").rglob("part-*.json"))
    assert archived[:1] == ["drop0"]
    assert not list(Path(root, "landing", "drop0").glob("part-*.json"))
    assert out.count() % 3 == 0

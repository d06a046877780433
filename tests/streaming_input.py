"""Lay out the topic export as several files so a stream sees several micro-batches."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


def split_topic_export(tables_dir: str, out_dir: str, parts: int, first: int = 0, last: int | None = None) -> list[str]:
    """Write rows of tracking_messages in publish order as ``parts`` files.

    Only files ``first`` .. ``last - 1`` are written (all by default), with
    increasing modification times so the stream reads them in order.
    """
    table = pq.read_table(os.path.join(tables_dir, "tracking_messages.parquet"))
    order = pc.sort_indices(table, sort_keys=[("publish_ts", "ascending"), ("topic_partition", "ascending"),
                                              ("msg_offset", "ascending")])
    table = table.take(order)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(out_dir, exist_ok=True)
    written = []
    stamp = time.time() - 1000
    for i in range(first, parts if last is None else last):
        path = os.path.join(out_dir, f"records-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (stamp + i, stamp + i))
        written.append(path)
    return written


def fail_after(batch: int):
    """A callback that fails once ``batch`` is written and before Spark commits it, so a restart replays it."""
    def fail(query: str, batch_id: int) -> None:
        if batch_id == batch:
            raise RuntimeError(f"made-up failure of {query}")
    return fail


def run_to_failure(queries: list[StreamingQuery]) -> None:
    """Wait for every query and check that each one failed."""
    for query in queries:
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            query.awaitTermination()

"""Sorted groups as Arrow batches: shuffle by a key, sort, and hand whole groups to numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut between two tables."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = int(np.searchsorted(keys, keys[-1], side="left"))
        if start or (open_rows and open_rows[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*open_rows, batch.slice(0, start)])
            open_rows = []
        open_rows.append(batch.slice(start))
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], Iterator[pa.RecordBatch]],
               schema: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``function`` to tables holding whole groups of the non-null long column ``key``."""
    def run(batches):
        for table in whole_groups(batches, key):
            if table.num_rows:
                yield from function(table)

    return (df.repartition(key).sortWithinPartitions(key, *order)
            .mapInArrow(run, schema))

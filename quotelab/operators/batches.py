"""Rebatch a sorted partition so that a task can process many complete groups at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], position_col: str, max_groups: int
) -> Iterator[pa.Table]:
    """Yield tables of at most `max_groups` complete groups. A group starts where `position_col` is 0."""
    buffer, starts, num_rows = [], np.empty(0, int), 0
    for batch in batches:
        buffer.append(batch)
        starts = np.append(
            starts, num_rows + np.flatnonzero(batch[position_col].to_numpy() == 0)
        )
        num_rows += len(batch)
        while len(starts) > max_groups:
            table = pa.Table.from_batches(buffer)
            split = starts[max_groups]
            yield table.slice(0, split)
            buffer = table.slice(split).to_batches()
            starts = starts[max_groups:] - split
            num_rows = num_rows - split
    if num_rows:
        yield pa.Table.from_batches(buffer)

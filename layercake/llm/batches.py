"""Helpers for operators that work on columns of Arrow or pandas batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pd.DataFrame], key: str, at_least: int = 200_000) -> Iterator[pd.DataFrame]:
    """Join batches sorted by ``key`` into frames that never split a key.

    A frame is passed on as soon as it has ``at_least`` rows of finished keys, so memory is bounded
    by that number plus the largest single key.
    """
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < at_least or batch[key].iloc[-1] == held[0][key].iloc[0]:
            continue
        frame = pd.concat(held, ignore_index=True)
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        yield frame.iloc[:cut]
        held, rows = [frame.iloc[cut:]], len(frame) - cut
    if held:
        yield pd.concat(held, ignore_index=True)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def computed_once(column: Column) -> Column:
    """The same column, kept from being copied into every filter and expression that uses it.

    The condition always holds. Spark does not move expressions that depend on the partition.
    """
    return F.when(F.spark_partition_id() >= 0, column)

"""Threshold chains: rows that exceed the last chosen row's value, found in parallel.

The first row of a key is its reference. A later row fires when its value
exceeds the reference's by more than a threshold, and becomes the reference.
Each firing depends on the one before, which looks like work for one task per
key. It isn't: within a block of rows, every row's successor is known without
the history before the block. So each block is summed up as a small table from
"reference on entering" to "reference on leaving", the tables of a key are
applied one after the other, and all blocks then find their firings at once.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import BLOCK_COLUMN, Blocks


def successors(values: np.ndarray, threshold: float) -> np.ndarray:
    """For each row the next row whose value is more than ``threshold`` above; the number of rows if none is."""
    nearest: list[int] = []  # rows after the current one that exceed all rows before them, farthest first
    out = np.full(len(values), len(values))
    for i in range(len(values) - 1, -1, -1):
        # Their values fall along the list, so those above the threshold come first.
        found = bisect_left(nearest, True, key=lambda j: not values[j] - values[i] > threshold)
        if found:
            out[i] = nearest[found - 1]
        while nearest and values[nearest[-1]] <= values[i]:
            nearest.pop()
        nearest.append(i)
    return out


def block_table(values: np.ndarray, threshold: float) -> tuple[list[float], list[float], float]:
    """How a block changes the reference: ``(least, leaves, first)``.

    A reference leaves as ``leaves[i]`` for the first ``i`` where ``least[i]``
    exceeds it by more than the threshold, else unchanged. ``first`` is what
    leaves a block whose first row is the key's first.
    """
    after = successors(values, threshold)
    last = np.arange(len(values))
    for i in range(len(values) - 1, -1, -1):
        if after[i] < len(values):
            last[i] = last[after[i]]
    records = np.flatnonzero(values > np.concatenate([[-np.inf], np.maximum.accumulate(values)[:-1]]))
    leaves = values[last[records]]
    final = np.append(leaves[1:] != leaves[:-1], True) if len(records) else np.zeros(0, bool)
    return values[records][final].tolist(), leaves[final].tolist(), float(values[last[0]])


def threshold_firings(df: DataFrame, key: str, order: str, value: str, threshold: float, blocks: Blocks) -> DataFrame:
    """The rows of ``df`` that fire, with all their columns. ``value`` is a number and never null.

    ``blocks`` cut each key's rows along ``order``. What one task handles is a
    block of rows, or one short table for each block of a key.
    """
    rows = df.withColumn(BLOCK_COLUMN, blocks.column(df, [key]))

    def sum_up(block: pd.DataFrame) -> pd.DataFrame:
        least, leaves, first = block_table(block.sort_values(order)[value].to_numpy(float), threshold)
        return pd.DataFrame({key: block[key].iloc[:1], BLOCK_COLUMN: block[BLOCK_COLUMN].iloc[:1],
                             "least": [least], "leaves": [leaves], "first": [first]})

    def enter(tables: pd.DataFrame) -> pd.DataFrame:
        tables, reference, entering = tables.sort_values(BLOCK_COLUMN), None, []
        for least, leaves, first in zip(tables["least"], tables["leaves"], tables["first"]):
            entering.append(reference)
            if reference is None:
                reference = first
            else:
                above = np.flatnonzero(np.asarray(least) - reference > threshold)
                reference = float(leaves[above[0]]) if len(above) else reference
        return pd.DataFrame({key: tables[key], BLOCK_COLUMN: tables[BLOCK_COLUMN], "reference": pd.array(entering, "Float64")})

    def fire(block: pd.DataFrame, entering: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(order)
        values, reference = block[value].to_numpy(float), entering["reference"].iloc[0]
        after = successors(values, threshold)
        if pd.isna(reference):
            at = after[0]
        else:
            above = np.flatnonzero(values - reference > threshold)
            at = above[0] if len(above) else len(values)
        fired = []
        while at < len(values):
            fired.append(at)
            at = after[at]
        return block.iloc[fired][df_columns]

    df_columns = df.columns
    kind = df.schema[key].dataType.simpleString()
    needed = rows.select(key, BLOCK_COLUMN, order, value)
    tables = needed.groupBy(key, BLOCK_COLUMN).applyInPandas(
        sum_up, f"`{key}` {kind}, {BLOCK_COLUMN} long, least array<double>, leaves array<double>, first double")
    entering = tables.groupBy(key).applyInPandas(enter, f"`{key}` {kind}, {BLOCK_COLUMN} long, reference double")
    return rows.groupBy(key, BLOCK_COLUMN).cogroup(entering.groupBy(key, BLOCK_COLUMN)).applyInPandas(fire, df.schema)

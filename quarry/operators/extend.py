"""Running user code inside a job: the extension surface.

User code is plain Python over pandas batches; Spark runs it on executors
(Arrow-batched), so it maps, filters, expands and aggregates whole tables
without a driver loop.  A user sink is a ``foreachBatch``-style function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Map (or filter, or expand) every batch with ``fn``; ``fn`` may return
    fewer or more rows than it gets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def aggregate_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Aggregate each group with ``fn`` (one pandas frame per group).

    Pre-aggregate with native functions where possible: a group is handed
    to ``fn`` whole.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def write_with(df: DataFrame, sink: Callable[[DataFrame], None]) -> DataFrame:
    """Run a user sink on the table and pass the table on, so later steps
    can keep using it."""
    sink(df)
    return df

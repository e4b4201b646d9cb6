"""Unions of inputs whose columns differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_inputs(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from an input is null
    there, and a column whose type differs between inputs becomes text in
    all of them, so no input is dropped for its layout."""
    types: dict[str, set[str]] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {name for name, ts in types.items() if len(ts) > 1}

    def cast(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in mixed else F.col(f"`{c}`")
                           for c in df.columns])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [cast(df) for df in frames])

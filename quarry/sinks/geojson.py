"""GeoJSON FeatureCollection sinks.

Features are serialised by every task; the collection text around them is
added per shard, so no single task ever holds more than one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_json(geometry_json: Column, properties: Column) -> Column:
    """A Feature as JSON text; ``geometry_json`` is GeoJSON text or null."""
    props = F.to_json(properties, {"ignoreNullFields": "false"})
    geom = F.coalesce(geometry_json, F.lit("null"))
    return F.concat(F.lit('{"type": "Feature", "geometry": '), geom, F.lit(', "properties": '), props, F.lit("}"))


def collections(features: DataFrame, feature_col: str = "feature", shards: int | None = None,
                collection_props: dict | None = None, shard_key: Column | None = None) -> DataFrame:
    """One FeatureCollection text per shard, by default as many as the session has
    shuffle partitions.  ``collection_props`` are merged at the top level of every collection."""
    import json as _json
    shards = shards or int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extra = ""
    if collection_props:
        extra = ", " + ", ".join(f"{_json.dumps(k)}: {_json.dumps(v)}" for k, v in collection_props.items())
    key = shard_key if shard_key is not None else F.pmod(F.xxhash64(F.col(feature_col)), F.lit(shards))
    grouped = features.groupBy(key.cast("bigint").alias("shard") if shard_key is None else key.alias("shard")).agg(
        F.collect_list(feature_col).alias("fs"))
    if shard_key is None:  # a shard without features is an empty collection
        grouped = (features.sparkSession.range(shards).toDF("shard").join(grouped, "shard", "left")
                   .withColumn("fs", F.coalesce("fs", F.array().cast("array<string>"))))
    body = F.array_join(F.col("fs"), ", ")
    text = F.concat(F.lit('{"type": "FeatureCollection"' + extra + ', "features": ['), body, F.lit("]}"))
    return grouped.select("shard", text.alias("value"))


def write_collections(features: DataFrame, path: str, feature_col: str = "feature", shards: int | None = None,
                      collection_props: dict | None = None, mode: str = "overwrite") -> None:
    """Write FeatureCollections, one file per shard (``shard=<n>/part-*``)."""
    (collections(features, feature_col, shards, collection_props)
     .repartition("shard").write.mode(mode).partitionBy("shard").text(path))

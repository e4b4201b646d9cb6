"""Jobs over replayed alert feeds and gauge listings (``alert_pages``, ``gauge_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import hazards as ops
from quarry.sinks import geojson
from quarry.sources.tables import read_table


def alert_geojson_export(spark: SparkSession, base_dir: str, keywords: str = "flood") -> DataFrame:
    """Flattened alerts that match the keyword pattern."""
    return ops.keyword_filter(ops.flatten_alerts(read_table(spark, base_dir, "alert_pages")), keywords)


def write_alert_geojson(spark: SparkSession, base_dir: str, out_path: str, keywords: str = "flood",
                        collection_props: dict | None = None, shards: int | None = None) -> DataFrame:
    """Write the matching alerts as FeatureCollections of their raw features,
    with ``collection_props`` merged at the top level."""
    alerts = ops.keyword_filter(ops.flatten_alerts(read_table(spark, base_dir, "alert_pages"), keep_raw=True),
                                keywords)
    geojson.write_collections(ops.alert_features(alerts), out_path, shards=shards,
                              collection_props=collection_props)
    return alerts.drop("_raw")


def gauge_point_export(spark: SparkSession, base_dir: str,
                       bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Gauge sites with valid coordinates."""
    sites = ops.gauge_sites(read_table(spark, base_dir, "gauge_lines"), bbox)
    return sites.select("file_name", "line_no", "site_no", "station_nm", "lon", "lat")


def gauges_under_alerts(spark: SparkSession, base_dir: str, keywords: str = "flood") -> DataFrame:
    """The gauges that lie inside the areas of matching alerts."""
    return ops.gauges_under_alerts(alert_geojson_export(spark, base_dir, keywords), gauge_point_export(spark, base_dir))


def write_gauge_points(spark: SparkSession, base_dir: str, out_path: str,
                       bbox: tuple[float, float, float, float] | None = None, shards: int | None = None) -> None:
    """Write the gauge sites as a FeatureCollection of points."""
    sites = ops.gauge_sites(read_table(spark, base_dir, "gauge_lines"), bbox)
    geojson.write_collections(ops.gauge_features(sites), out_path, shards=shards)


def read_rdb_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw tab-separated listings as numbered lines ``(file_name, line_no, line)``.

    Each listing is read whole (``wholetext``), which keeps the line order.
    """
    from pyspark.sql import functions as F
    df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    return df.select("file_name", F.posexplode(F.split(F.regexp_replace("value", "\r", ""), "\n", -1))
                     .alias("pos", "line")).select("file_name", (F.col("pos") + 1).alias("line_no"), "line")

"""Jobs over downloaded county census rows (``county_acs``, ``boundaries``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import census as ops
from quarry.session import work_path
from quarry.sinks import files
from quarry.sources.tables import read_table


def county_panel_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean county-year panel."""
    return ops.county_panel(read_table(spark, base_dir, "county_acs"))


def state_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """County panel rolled up to states per year."""
    return ops.state_rollup(county_panel_export(spark, base_dir))


def write_county_panel(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the panel and the state rollup once per state, in county and year order.

    Outputs are ``{out_dir}/county/state_abbr=XX/`` and ``{out_dir}/state/state_abbr=XX/``.
    Tasks take ranges of this order, so a large state spreads over several, and its files
    in name order hold its rows in order.
    """
    panel = county_panel_export(spark, base_dir)
    for table, folder, order in ((panel, "county", ["state_abbr", "CountyFIPS", "Year"]),
                                 (ops.state_rollup(panel), "state", ["state_abbr", "Year"])):
        order = [F.asc_nulls_last(c) for c in order]
        files.write_csv(table.repartitionByRange(*order).sortWithinPartitions(*order), f"{out_dir}/{folder}",
                        partition_by=["state_abbr"])


def write_filled_series(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the unbroken county series as one file per state, each in county and year order;
    returns what was written."""
    series = ops.filled_series(county_panel_export(spark, base_dir)).withColumn("state", F.substring("CountyFIPS", 1, 2))
    ordered = series.repartition("state").sortWithinPartitions("state", "CountyFIPS", "Year")
    files.write_parquet(ordered, out_dir, partition_by=["state"])
    return spark.read.parquet(out_dir).drop("state")


def county_series_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every county's yearly series with missing values filled in."""
    return write_filled_series(spark, base_dir, work_path(spark, f"county-series-{uuid.uuid4().hex}"))


def read_named_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read CSV files named like ``WV_acs5_2020_county.csv`` and tag each row
    with the state and year taken from its file name; other files are skipped."""
    df = spark.read.csv(pattern, header=True).select("*", F.col("_metadata.file_name").alias("_file"))
    rx = r"^([A-Z]{2})_[A-Za-z0-9]+_(\d{4})_[A-Za-z]+\.csv$"
    return (df.filter(F.col("_file").rlike(rx))
            .withColumn("file_state", F.regexp_extract("_file", rx, 1))
            .withColumn("file_year", F.regexp_extract("_file", rx, 2).cast("int"))
            .drop("_file"))


def value_bounds(spark: SparkSession, base_dir: str, metric: str = "MedianHouseholdIncome",
                 vmin: float | None = None, vmax: float | None = None) -> DataFrame:
    """Fixed colour range of a metric."""
    return ops.value_bounds(county_panel_export(spark, base_dir), metric, vmin, vmax)


def time_axis(spark: SparkSession, base_dir: str, fps: int = 30, seconds: int = 10) -> DataFrame:
    """Time steps of the panel with the frames each is held for."""
    return ops.time_axis(county_panel_export(spark, base_dir), "Year", fps, seconds)


def top_n_per_period(spark: SparkSession, base_dir: str, metric: str = "Population",
                     group: str = "CountyName", top_n: int = 10) -> DataFrame:
    """Bar-race frame table: the largest counties per year."""
    return ops.top_n_per_period(county_panel_export(spark, base_dir), metric, group, top_n)


def region_frames(spark: SparkSession, base_dir: str, metric: str = "MedianHouseholdIncome") -> DataFrame:
    """Map frame data: every county for every year, with its value or null."""
    counties = read_table(spark, base_dir, "boundaries").filter(F.col("level") == "county")
    return ops.region_frames(county_panel_export(spark, base_dir), counties, metric)


def expanding_frames(spark: SparkSession, base_dir: str, metric: str = "MedianHouseholdIncome",
                     strict: bool = False) -> DataFrame:
    """Cumulative line-chart frames over the state rollup."""
    return ops.expanding_frames(state_rollup(spark, base_dir), metric, strict)


def metric_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titled map and line series per state and metric."""
    panel = county_panel_export(spark, base_dir)
    return ops.metric_series(panel, ops.state_rollup(panel))


def census_request_grid(spark: SparkSession, base_dir: str, years: str = "2009-2023,2025",
                        states: list[str] | None = None) -> DataFrame:
    """The grid of county census requests per year and state."""
    return ops.request_grid(read_table(spark, base_dir, "county_acs"), ops.listed_years(years), states)

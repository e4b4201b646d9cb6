"""County census panels and the chart-ready tables derived from them.

The chart tables (map frames, bar-race ranks, cumulative line frames, time
axes) are built as plain tables for all states at once.  Where a table needs
"every time step", the distinct steps are computed once as a scalar subquery
(a sorted array of years, bounded by the calendar) and exploded per row, so
no cross join is planned.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_integer, parse_number, zfill
from quarry.functions.text import split_camel_case, strip
from quarry.operators.ranking import top_n_per_group

PANEL_METRICS = ["MedianHouseholdIncome", "Population"]
PANEL_KEYS = ["state_abbr", "state_fips", "CountyFIPS", "CountyName", "Year"]


def county_name(name: Column, keep_suffix: bool = False) -> Column:
    """Upper-cased county name: the text before the first comma, with a
    trailing word ``county`` (any case) removed unless ``keep_suffix``."""
    head = F.substring_index(name, ",", 1)
    if not keep_suffix:
        head = F.regexp_replace(head, r"(?i)(^|\s)county\s*$", "")
    return F.upper(strip(head))


def county_panel(raw: DataFrame) -> DataFrame:
    """Typed county-year panel from downloaded census rows (all text).

    One output row per input row.  Codes keep leading zeros (padded, never
    truncated); metrics are parsed as doubles, sentinel values kept.
    """
    return raw.select(
        F.col("state_abbr"),
        zfill(strip(F.col("state")), 2).alias("state_fips"),
        zfill(strip(F.col("county_fips")), 5).alias("CountyFIPS"),
        county_name(F.col("NAME")).alias("CountyName"),
        parse_integer(F.col("year")).alias("Year"),
        *[parse_number(F.col(m)).alias(m) for m in PANEL_METRICS])


def state_rollup(panel: DataFrame, sum_metrics: tuple[str, ...] = ("Population",),
                 mean_metrics: tuple[str, ...] = ("MedianHouseholdIncome",)) -> DataFrame:
    """Per state and year: summed metrics (0 when all null) and unweighted
    means of the others.  Rows with a null year are left out."""
    aggs = [F.min("state_fips").alias("state_fips")]
    aggs += [F.avg(m).alias(m) for m in mean_metrics]
    aggs += [F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in sum_metrics]
    return (panel.filter(F.col("Year").isNotNull())
            .groupBy("state_abbr", "Year").agg(*aggs)
            .select("state_abbr", "state_fips", "Year", *mean_metrics, *sum_metrics))


def distinct_years(panel: DataFrame, col: str = "Year") -> Column:
    """The sorted distinct non-null years of ``panel`` as a scalar subquery."""
    return panel.select(F.array_sort(F.collect_set(F.col(col)))).scalar()


def value_bounds(panel: DataFrame, metric: str, vmin: float | None = None,
                 vmax: float | None = None) -> DataFrame:
    """Global min and max of a metric (0.0 and 1.0 when there are no values),
    unless either bound is overridden."""
    lo = F.lit(float(vmin)) if vmin is not None else F.coalesce(F.min(metric).cast("double"), F.lit(0.0))
    hi = F.lit(float(vmax)) if vmax is not None else F.coalesce(F.max(metric).cast("double"), F.lit(1.0))
    return panel.agg(lo.alias("vmin"), hi.alias("vmax"))


def time_axis(panel: DataFrame, time_col: str = "Year", fps: int = 30, seconds: int = 10) -> DataFrame:
    """Sorted distinct time steps, numbered from 1, each held for
    ``max(1, floor(seconds * fps / n_times))`` frames."""
    ys = panel.agg(F.array_sort(F.collect_set(F.col(time_col))).alias("ys"))
    n = F.size("ys")
    frames = F.greatest(F.lit(1), F.floor(F.lit(seconds * fps) / n)).cast("int")
    return ys.select(F.posexplode("ys").alias("pos", time_col), frames.alias("frames")) \
        .select((F.col("pos") + 1).cast("int").alias("step"), F.col(time_col).cast("int"), "frames")


def top_n_per_period(panel: DataFrame, metric: str = "Population", group: str = "CountyName",
                     top_n: int = 10, time_col: str = "Year") -> DataFrame:
    """Per time step, the ``top_n`` groups by summed metric; ties by group."""
    sums = (panel.filter(F.col(time_col).isNotNull())
            .groupBy(time_col, F.col(group).alias("group_value"))
            .agg(F.coalesce(F.sum(metric), F.lit(0.0)).cast("double").alias("value")))
    ranked = top_n_per_group(sums, [time_col], [F.desc("value"), F.asc("group_value")], top_n)
    return ranked.select(F.col(time_col).cast("int"), F.col("rank").cast("int"), "group_value", "value")


def region_frames(panel: DataFrame, regions: DataFrame, metric: str = "MedianHouseholdIncome",
                  region_key: str = "region_id", panel_key: str = "CountyFIPS") -> DataFrame:
    """For every time step and every region, the metric value or null.

    Repeated panel rows for one region and year are averaged.  The grid is
    the regions table with the scalar array of years exploded into it, then
    left-joined to the panel on ``(region, year)``.
    """
    values = (panel.filter(F.col("Year").isNotNull())
              .groupBy(zfill(F.col(panel_key), 5).alias("_rk"), F.col("Year").alias("_y"))
              .agg(F.avg(metric).cast("double").alias("value")))
    grid = regions.select(zfill(F.col(region_key), 5).alias("region_id"),
                          F.explode(distinct_years(panel)).alias("Year"))
    out = grid.join(values, (grid["region_id"] == values["_rk"]) & (grid["Year"] == values["_y"]), "left")
    return out.select(F.col("Year").cast("int"), "region_id", "value")


def expanding_frames(rollup: DataFrame, metric: str = "MedianHouseholdIncome", strict: bool = False,
                     time_col: str = "Year", key: str = "state_abbr") -> DataFrame:
    """Cumulative chart frames: for every time step ``s``, every row with time
    ``<= s`` (``< s`` when ``strict``), tagged ``frame_year = s``.

    The output is quadratic in the number of steps by definition; each row is
    expanded independently, so the work spreads over all tasks.
    """
    with_steps = rollup.withColumn("_ys", distinct_years(rollup, time_col))
    later = F.filter("_ys", (lambda s: s > F.col(time_col)) if strict else (lambda s: s >= F.col(time_col)))
    out = with_steps.select(F.explode(later).alias("frame_year"), key,
                            F.col(time_col).cast("int").alias("Year"), F.col(metric).cast("double").alias("value"))
    return out.withColumn("frame_year", F.col("frame_year").cast("int"))


def metric_series(panel: DataFrame, rollup: DataFrame, metrics: list[str] = PANEL_METRICS) -> DataFrame:
    """One titled series per state and metric as a long table: ``map`` rows
    per county and year from the panel, ``line`` rows per year from the rollup."""
    def long(df: DataFrame, kind: str, region: Column) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                    for m in metrics]))
        return df.select("state_abbr", region.alias("region_id"), F.col("Year").cast("int"),
                         cells.alias("c"), F.lit(kind).alias("kind"))

    both = long(panel, "map", F.col("CountyFIPS")).unionByName(long(rollup, "line", F.col("state_abbr")))
    title = F.concat_ws(" ", F.col("state_abbr"), split_camel_case(F.col("c.metric")))
    return both.select("state_abbr", F.col("c.metric").alias("metric"), "kind", title.alias("title"),
                       "region_id", "Year", F.col("c.value").alias("value")).filter("value is not null")


def listed_years(listing: str) -> Column:
    """The distinct years of a listing such as ``2009-2023,2025``, as a sorted array."""
    spans = F.filter(F.split(F.lit(listing), ","), lambda span: F.trim(span) != "")
    ends = F.transform(spans, lambda span: F.split(span, "-").cast("array<int>"))
    years = F.flatten(F.transform(ends, lambda e: F.sequence(F.get(e, 0), F.element_at(e, -1))))
    return F.array_sort(F.array_distinct(years))


def request_grid(raw: DataFrame, years: Column, states: list[str] | None = None) -> DataFrame:
    """Every (year, state) census request with the state's 2-digit code.

    A state's code is the most frequent padded ``state`` value of its rows
    (ties to the smaller code); states without a code are skipped.
    """
    codes = (raw.select("state_abbr", zfill(strip(F.col("state")), 2).alias("code"))
             .filter(F.col("code").isNotNull() & (F.col("code") != ""))
             .groupBy("state_abbr", "code").agg(F.count(F.lit(1)).alias("n")))
    best = top_n_per_group(codes, ["state_abbr"], [F.desc("n"), F.asc("code")], 1)
    if states is not None:
        best = best.filter(F.col("state_abbr").isin(list(states)))
    return best.select(F.explode(years).alias("year"),
                       "state_abbr", F.col("code").alias("state_fips"))


def filled_series(panel: DataFrame, metrics: tuple[str, ...] = ("MedianHouseholdIncome", "Population")) -> DataFrame:
    """One row per ``CountyFIPS`` and year from the county's first to its last.

    A metric's known value in a year is the mean of its distinct values; null, NaN and
    negative ones mark missing values.  Missing years lie on the straight line between the
    nearest known ones on both sides, which a column such as ``income_filled`` or
    ``population_filled`` marks, and are null where a side is lacking.
    """
    rows = panel.filter(F.col("Year").between(1000, 9999))

    def mean(metric: str) -> Column:
        values = F.array_sort(F.collect_set(F.when((F.col(metric) >= 0) & ~F.isnan(metric), F.col(metric))))
        return F.try_divide(F.aggregate(values, F.lit(0.0), lambda a, x: a + x), F.size(values))

    known = rows.groupBy("CountyFIPS", "Year").agg(*(mean(m).alias(m) for m in metrics))
    years = rows.groupBy("CountyFIPS").agg(F.explode(F.sequence(F.min("Year"), F.max("Year"))).alias("Year"))
    series = years.withColumnRenamed("CountyFIPS", "_county").withColumnRenamed("Year", "_year").join(
        known, F.col("_county").eqNullSafe(F.col("CountyFIPS")) & (F.col("_year") == F.col("Year")), "left")
    series = series.select(F.col("_county").alias("CountyFIPS"), F.col("_year").alias("Year"), *metrics)
    order = Window.partitionBy("CountyFIPS").orderBy("Year")
    flags = []
    for m in metrics:
        point = F.when(F.col(m).isNotNull(), F.struct(F.col("Year").alias("year"), F.col(m).alias("value")))
        before = F.last(point, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        after = F.first(point, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
        series = series.withColumn("_before", before).withColumn("_after", after)
        line = F.col("_before.value") + (F.col("_after.value") - F.col("_before.value")) \
            * (F.col("Year") - F.col("_before.year")) / F.nullif(F.col("_after.year") - F.col("_before.year"), F.lit(0))
        flag = re.findall("[A-Z][a-z]*", m)[-1].lower() + "_filled"
        flags.append(flag)
        series = series.withColumn(flag, F.col(m).isNull() & line.isNotNull()).withColumn(m, F.coalesce(m, line))
    return series.select("CountyFIPS", "Year", *metrics, *flags)

"""Table profiling: missing values, frequent values and numeric summaries.

Each profile is one aggregation pass over the table (partial aggregates in
every task, one small merge), followed by an unpivot of the tiny result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.numbers import parse_number
from quarry.operators.ranking import top_n_per_group


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, the rows whose value is null or the empty string.

    Columns without missing values are left out; ``total_rows`` counts every
    input row, repeats included.  Columns: column_name, n_missing, total_rows.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | (c == "") if isinstance(f.dataType, StringType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                      for i, f in enumerate(df.schema.fields)])
    out = one.select(F.inline(pairs), F.col("_total").alias("total_rows"))
    return out.filter(F.col("n_missing") > 0)


def top_values(df: DataFrame, columns: list[str], top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent non-empty values of each listed column.

    Values are compared exactly; ties go to the smaller value; ranks run from
    1 without gaps.  Columns: column_name, rank, value, n.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns])).alias("cell")).select("cell.*")
    counts = (cells.filter(F.col("value").isNotNull() & (F.col("value") != ""))
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_n_per_group(counts, ["column_name"], [F.desc("n"), F.asc("value")], top_n)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n")


def numeric_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of the values that parse as
    decimal numbers.  The deviation is 0.0 for n <= 1; with n = 0 the mean is
    0.0 and min and max are null.  Columns: column_name, n, mean, stddev, min, max.
    """
    parsed = df.select(*[parse_number(F.col(f"`{c}`")).alias(f"_v{i}") for i, c in enumerate(columns)])
    aggs = []
    for i in range(len(columns)):
        v = F.col(f"_v{i}")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    one = parsed.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"_n{i}").alias("n"),
        F.coalesce(F.col(f"_a{i}"), F.lit(0.0)).alias("mean"),
        F.when(F.col(f"_n{i}") <= 1, F.lit(0.0)).otherwise(F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias("stddev"),
        F.col(f"_lo{i}").alias("min"),
        F.col(f"_hi{i}").alias("max")) for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def profile_document(df: DataFrame, top_columns: list[str], numeric_columns: list[str],
                     top_n: int = 20) -> DataFrame:
    """The whole profile as one JSON document (a one-row, one-column table):
    ``generated_at``, ``total_rows``, ``null_counts``, ``top_values`` and
    ``numeric_stats``.  Every part is a bounded aggregate, so the document
    stays small whatever the table size.
    """
    nulls = null_profile(df)
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    null_map = nulls.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "n_missing"))).alias("m"))
    tops = (top_values(df, top_columns, top_n)
            .groupBy("column_name")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value", "n"))),
                             lambda s: F.struct(s["value"].alias("value"), s["n"].alias("count"))).alias("vals"))
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "vals"))).alias("t")))
    stats = (numeric_stats(df, numeric_columns)
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "column_name", F.struct("n", "mean", "stddev", "min", "max")))).alias("s")))
    # Each part is a one-row aggregate read as a scalar subquery: no join at all.
    doc = F.struct(F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at"),
                   total.scalar().alias("total_rows"), null_map.scalar().alias("null_counts"),
                   tops.scalar().alias("top_values"), stats.scalar().alias("numeric_stats"))
    return df.sparkSession.range(1).select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))

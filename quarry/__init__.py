"""quarry: turn messy landed data into clean, analysis-ready tables with Spark.

Every operator is a plain function over DataFrames or Columns.  Sources turn
landed records into typed tables, operators reshape, join and aggregate them,
sinks write the results, and the ``plans`` modules compose them into the
end-to-end jobs that a data team runs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]

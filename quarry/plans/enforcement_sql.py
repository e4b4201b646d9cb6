"""Reference SQL (DuckDB dialect) stating what the enforcement jobs return.

The tests run each statement over the same Parquet tables, registered as views
under their table names, and compare the result with the Spark job.
"""

# Lenient date of a text column, in DuckDB: ISO date with optional time and
# zone (wall-clock date kept) or MM/DD/YYYY, after stripping white space.
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_ISO = "'^(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)? ?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?$'"
_US = "'^\\d{{2}}/\\d{{2}}/\\d{{4}}$'"


def lenient_date_sql(c: str) -> str:
    s = _STRIP.format(c=c)
    iso, us = _ISO.format(), _US.format()
    return (f"(CASE WHEN regexp_matches({s}, {iso}) THEN try_strptime(regexp_extract({s}, {iso}, 1), '%Y-%m-%d')::DATE "
            f"WHEN regexp_matches({s}, {us}) THEN try_strptime({s}, '%m/%d/%Y')::DATE END)")


MONTHLY_COUNTS_SQL = f"""
SELECT date_trunc('month', d)::DATE AS month, count(*) AS n
FROM (SELECT {lenient_date_sql('apprehension_date')} AS d FROM stage_records
      WHERE starts_with(source_file, 'Arrests'))
WHERE d IS NOT NULL GROUP BY 1
"""

STAGE_EVENT_LOG_SQL = f"""
SELECT individual_id, d AS date, stage FROM (
  SELECT individual_id,
         CASE WHEN starts_with(source_file, 'Arrests') THEN {lenient_date_sql('apprehension_date')}
              WHEN starts_with(source_file, 'Detainers') THEN {lenient_date_sql('detainer_issued_date')}
              WHEN starts_with(source_file, 'Detentions') THEN {lenient_date_sql('book_in_date')}
              WHEN starts_with(source_file, 'Removals') THEN {lenient_date_sql('departed_date')} END AS d,
         CASE WHEN starts_with(source_file, 'Arrests') THEN 'arrest'
              WHEN starts_with(source_file, 'Detainers') THEN 'detainer'
              WHEN starts_with(source_file, 'Detentions') THEN 'detention'
              WHEN starts_with(source_file, 'Removals') THEN 'removal' END AS stage
  FROM stage_records)
WHERE d IS NOT NULL AND stage IS NOT NULL
"""

_STAGE_COLS = ["source_file", "row_no", "individual_id", "apprehension_date", "detainer_issued_date",
               "book_in_date", "book_out_date", "departed_date", "state", "gender", "citizenship",
               "arresting_agency", "risk_category", "age", "landed_at"]
_TEXT_COLS = set(_STAGE_COLS) - {"row_no", "landed_at"}

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL" + (f" OR {c} = ''" if c in _TEXT_COLS else "")
    + f") AS n_missing, count(*) AS total_rows FROM stage_records" for c in _STAGE_COLS) + ") WHERE n_missing > 0"

TOP_VALUES_SQL = """
SELECT column_name, rank::INTEGER AS rank, value, n FROM (
  SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank
  FROM (SELECT column_name, value, count(*) AS n FROM (
          SELECT 'state' AS column_name, state AS value FROM stage_records UNION ALL
          SELECT 'gender', gender FROM stage_records UNION ALL
          SELECT 'citizenship', citizenship FROM stage_records UNION ALL
          SELECT 'arresting_agency', arresting_agency FROM stage_records)
        WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2))
WHERE rank <= 10
"""

NUMERIC_STATS_SQL = """
SELECT 'age' AS column_name, count(v) AS n, coalesce(avg(v), 0.0) AS mean,
       CASE WHEN count(v) <= 1 THEN 0.0 ELSE stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN regexp_matches(s, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$') THEN s::DOUBLE END AS v
      FROM (SELECT regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS s FROM stage_records))
"""

REGION_COUNTS_SQL = """
SELECT b.region_id, b.name, b.geometry, coalesce(c.n, 0) AS n
FROM boundaries b LEFT JOIN (
  SELECT state, count(*) AS n FROM stage_records
  WHERE starts_with(source_file, 'Detentions') AND state IS NOT NULL AND state <> '' GROUP BY state) c
ON b.region_id = c.state
WHERE b.level = 'state'
"""

ONE_HOT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT source_file, row_no, '{c}_' || coalesce({c}, 'UNK') AS feature FROM stage_records "
    f"WHERE starts_with(source_file, 'Detentions')"
    for c in ["gender", "citizenship", "risk_category", "arresting_agency"]) + ")"

"""Reference SQL (DuckDB dialect) stating what the census jobs return."""

_NUM = "'^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$'"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _num(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_matches({s}, {_NUM}) THEN {s}::DOUBLE END)"


def _pad(c: str, w: int) -> str:
    s = _strip(c)
    return f"(CASE WHEN length({s}) < {w} THEN lpad({s}, {w}, '0') ELSE {s} END)"


COUNTY_PANEL_SQL = f"""
SELECT state_abbr, {_pad('state', 2)} AS state_fips, {_pad('county_fips', 5)} AS CountyFIPS,
       upper({_strip("regexp_replace(split_part(NAME, ',', 1), '(?i)(^|\\s)county\\s*$', '')")}) AS CountyName,
       (CASE WHEN {_num('year')} = floor({_num('year')}) THEN {_num('year')}::INTEGER END) AS Year,
       {_num('MedianHouseholdIncome')} AS MedianHouseholdIncome, {_num('Population')} AS Population
FROM county_acs
"""

STATE_ROLLUP_SQL = f"""
SELECT state_abbr, min(state_fips) AS state_fips, Year, avg(MedianHouseholdIncome) AS MedianHouseholdIncome,
       coalesce(sum(Population), 0.0) AS Population
FROM ({COUNTY_PANEL_SQL}) WHERE Year IS NOT NULL GROUP BY state_abbr, Year
"""

VALUE_BOUNDS_SQL = f"""
SELECT coalesce(min(MedianHouseholdIncome), 0.0) AS vmin, coalesce(max(MedianHouseholdIncome), 1.0) AS vmax
FROM ({COUNTY_PANEL_SQL})
"""

TIME_AXIS_SQL = f"""
SELECT (row_number() OVER (ORDER BY Year))::INTEGER AS step, Year,
       greatest(1, floor(300.0 / count(*) OVER ()))::INTEGER AS frames
FROM (SELECT DISTINCT Year FROM ({COUNTY_PANEL_SQL}) WHERE Year IS NOT NULL)
"""

TOP_N_PER_PERIOD_SQL = f"""
SELECT Year, rank::INTEGER AS rank, group_value, value FROM (
  SELECT Year, group_value, value,
         row_number() OVER (PARTITION BY Year ORDER BY value DESC, group_value ASC NULLS FIRST) AS rank
  FROM (SELECT Year, CountyName AS group_value, coalesce(sum(Population), 0.0) AS value
        FROM ({COUNTY_PANEL_SQL}) WHERE Year IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

REGION_FRAMES_SQL = f"""
WITH panel AS ({COUNTY_PANEL_SQL}),
years AS (SELECT DISTINCT Year FROM panel WHERE Year IS NOT NULL),
vals AS (SELECT {_pad('CountyFIPS', 5)} AS rk, Year, avg(MedianHouseholdIncome) AS value
         FROM panel WHERE Year IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT {_pad('region_id', 5)} AS region_id, y.Year FROM boundaries b, years y WHERE b.level = 'county')
SELECT g.Year, g.region_id, v.value FROM grid g LEFT JOIN vals v ON g.region_id = v.rk AND g.Year = v.Year
"""

EXPANDING_FRAMES_SQL = f"""
WITH r AS ({STATE_ROLLUP_SQL}), steps AS (SELECT DISTINCT Year AS s FROM r)
SELECT s AS frame_year, state_abbr, Year, MedianHouseholdIncome AS value FROM r JOIN steps ON r.Year <= steps.s
"""

CENSUS_REQUEST_GRID_SQL = f"""
WITH codes AS (SELECT state_abbr, {_pad('state', 2)} AS code, count(*) AS n FROM county_acs
               WHERE state IS NOT NULL GROUP BY 1, 2),
best AS (SELECT state_abbr, code FROM (SELECT *, row_number() OVER (PARTITION BY state_abbr ORDER BY n DESC, code) AS r
                                       FROM codes WHERE code <> '') WHERE r = 1),
years AS (SELECT DISTINCT unnest(range(2009, 2024) || [2025])::INTEGER AS year)
SELECT year, state_abbr, code AS state_fips FROM years, best
"""

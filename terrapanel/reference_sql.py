"""DuckDB SQL stating what the deterministic jobs return.

Each constant is one query over the input tables registered as views under
their own names (``gdp_extract``, ``state_profile``, ...). The tests run them
next to the Spark jobs on small inputs and compare the rows. The SQL is written
independently of the Spark plans: window ranks, ``quantile_cont`` and plain
``UNPIVOT`` instead of the distributed rank and grouped structs.
"""

from __future__ import annotations

# A cell is a number when it is an optional minus, digits and an optional decimal part.
NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {NUMBER}) THEN CAST({x} AS DOUBLE) END"


def _key(x: str, n: int = 8) -> str:
    k = f"regexp_replace({x}, '[\"\\s]', '', 'g')"
    return f"CASE WHEN length({k}) < {n} THEN lpad({k}, {n}, '0') ELSE {k} END"


def _extract_rows(table: str, lines: str, leaf: bool = True) -> str:
    """One row per cleaned good key and line code of an extract (copies dropped)."""
    leaf_cond = "AND area_key NOT LIKE '%000000' AND area_key NOT LIKE '9%'" if leaf else ""
    return f"""
      SELECT * EXCLUDE (GeoFIPS) FROM (
        SELECT DISTINCT * FROM (SELECT {_key('GeoFIPS')} AS area_key, * FROM {table} WHERE LineCode IN ({lines}))
        WHERE regexp_full_match(area_key, '[0-9]{{8}}') {leaf_cond}
      ) QUALIFY row_number() OVER (PARTITION BY area_key, LineCode ORDER BY GeoFIPS) = 1"""


def _long(table: str, lines: str, leaf: bool = True) -> str:
    return f"""
      SELECT area_key, GeoName, LineCode, CAST(substr(yc, 2) AS INTEGER) AS year, raw
      FROM (UNPIVOT ({_extract_rows(table, lines, leaf)}) ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yc VALUE raw)"""


AREA_OUTPUT_PANEL_SQL = f"""
SELECT area_key, GeoName AS area_name, year, {_num('raw')} * 1000 AS gdp
FROM ({_long('gdp_extract', '3')}) WHERE {_num('raw')} IS NOT NULL
"""

_INCOME_PANEL = f"""
  inc AS ({_long('income_extract', '2, 3')}),
  parents AS (SELECT DISTINCT state AS parent_code, NAME AS parent_name FROM state_profile WHERE state <> '72'),
  nat AS (SELECT CAST(substr(yc, 2) AS INTEGER) AS year, {_num('raw')} AS national
          FROM (UNPIVOT ({_extract_rows('income_extract', '3', leaf=False)}) ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yc VALUE raw)
          WHERE area_key = '00000000'),
  l3 AS (SELECT area_key, GeoName, year, {_num('raw')} AS income FROM inc WHERE LineCode = 3 AND {_num('raw')} IS NOT NULL),
  l2 AS (SELECT area_key, year, {_num('raw')} AS population FROM inc WHERE LineCode = 2),
  panel AS (
    SELECT l3.area_key, l3.GeoName AS area_name, l3.year, l2.population, l3.income AS income_per_head,
           p.parent_code, p.parent_name, nat.national AS national_income_per_head,
           l3.income / nat.national * 100 AS income_index
    FROM l3 JOIN parents p ON substr(l3.area_key, 1, 2) = p.parent_code
    LEFT JOIN l2 ON l2.area_key = l3.area_key AND l2.year = l3.year
    LEFT JOIN nat ON nat.year = l3.year)
"""

BENCHMARK_INDEX_PANEL_SQL = f"WITH {_INCOME_PANEL} SELECT * FROM panel"

_POOLED = f"""
  {_INCOME_PANEL},
  gdp AS (SELECT area_key, year, {_num('raw')} * 1000 AS gdp FROM ({_long('gdp_extract', '3')})),
  rows AS (SELECT p.area_key, p.year, g.gdp, p.population FROM panel p JOIN gdp g USING (area_key, year)
           WHERE p.population > 0 AND g.gdp IS NOT NULL),
  bench AS (SELECT year, sum(gdp) / sum(population) AS benchmark FROM rows GROUP BY year),
  pooled AS (SELECT area_key, year, gdp, population, gdp / population AS gdp_per_head, benchmark AS benchmark_gdp_per_head,
                    gdp / population / benchmark * 100 AS gdp_index FROM rows JOIN bench USING (year))
"""

POOLED_INDEX_PANEL_SQL = f"WITH {_POOLED} SELECT * FROM pooled"

WINDOW_BREAKOUTS_SQL = f"""
WITH {_INCOME_PANEL},
  per AS (
    SELECT area_key, min(area_name) AS area_name, min(parent_name) AS parent_name,
           max(CASE WHEN year = 1969 THEN 1 END) AS has_first,
           max(CASE WHEN year = 1969 THEN population END) AS population_start,
           max(CASE WHEN year = 2024 THEN population END) AS population_end,
           avg(CASE WHEN year BETWEEN 1969 AND 1979 THEN income_index END) AS index_start,
           avg(CASE WHEN year BETWEEN 2020 AND 2024 THEN income_index END) AS index_end,
           avg(CASE WHEN year BETWEEN 1969 AND 1979 THEN income_per_head END) AS income_start,
           avg(CASE WHEN year BETWEEN 2020 AND 2024 THEN income_per_head END) AS income_end,
           stddev_samp(CASE WHEN year BETWEEN 1969 AND 2024 THEN income_index END) AS volatility
    FROM panel GROUP BY area_key),
  q AS (SELECT * FROM per WHERE has_first IS NOT NULL AND population_end IS NOT NULL),
  r AS (SELECT *,
          CASE WHEN index_start IS NOT NULL THEN rank() OVER (PARTITION BY index_start IS NULL ORDER BY index_start DESC) END AS rank_start,
          CASE WHEN index_end IS NOT NULL THEN rank() OVER (PARTITION BY index_end IS NULL ORDER BY index_end DESC) END AS rank_end
        FROM q),
  p75 AS (SELECT quantile_cont(volatility, 0.75) AS p75 FROM q)
SELECT area_key, area_name, parent_name, population_start, population_end, index_start, index_end, income_start, income_end,
       CAST(rank_start AS BIGINT) AS rank_start, CAST(rank_end AS BIGINT) AS rank_end,
       index_end - index_start AS change, index_end / nullif(index_start, 0) AS ratio,
       (population_end / nullif(population_start, 0) - 1) * 100 AS population_change_pct,
       CAST(rank_start - rank_end AS BIGINT) AS rank_gain, volatility,
       coalesce(volatility > p75, false) AS high_volatility, '1969-1979 to 2020-2024' AS period
FROM r, p75
"""

ENDPOINT_BREAKOUTS_SQL = f"""
WITH {_POOLED},
  per AS (SELECT area_key, max(CASE WHEN year = 2001 THEN gdp_index END) AS index_start,
                 max(CASE WHEN year = 2024 THEN gdp_index END) AS index_end
          FROM pooled WHERE year IN (2001, 2024) GROUP BY area_key),
  q AS (SELECT *, rank() OVER (ORDER BY index_start DESC) AS rank_start, rank() OVER (ORDER BY index_end DESC) AS rank_end
        FROM per WHERE index_start IS NOT NULL AND index_end IS NOT NULL)
SELECT area_key, index_start, index_end, index_end - index_start AS change, index_end / nullif(index_start, 0) AS ratio,
       CAST(rank_start AS BIGINT) AS rank_start, CAST(rank_end AS BIGINT) AS rank_end,
       CAST(rank_start - rank_end AS BIGINT) AS rank_gain, '2001 to 2024' AS period
FROM q
"""

URBAN_CLASSES_SQL = f"""
WITH k AS (SELECT {_key('FIPS')} AS area_key, * FROM urban_codes),
  w AS (SELECT area_key, min(State) AS parent_abbr, min(County_Name) AS area_name,
               min(CASE WHEN Attribute = 'RUCC_2023' THEN Value END) AS code,
               min(CASE WHEN Attribute = 'Description' THEN Value END) AS urban_label,
               min(CASE WHEN Attribute = 'Population_2020' THEN Value END) AS pop
        FROM k GROUP BY area_key)
SELECT area_key, parent_abbr, area_name, CAST(trim(code) AS INTEGER) AS urban_code, urban_label,
       {_num('trim(pop)')} AS population_2020, CAST(trim(code) AS INTEGER) <= 3 AS metro
FROM w WHERE regexp_full_match(trim(code), '[0-9]+') AND CAST(trim(code) AS INTEGER) BETWEEN 1 AND 9
"""

OUTPUT_CONCENTRATION_SQL = f"""
WITH panel AS ({AREA_OUTPUT_PANEL_SQL}),
  r AS (SELECT year, gdp, row_number() OVER (PARTITION BY year ORDER BY gdp DESC) AS rn, count(*) OVER (PARTITION BY year) AS n FROM panel)
SELECT year, CAST(max(n) AS BIGINT) AS area_count,
       sum(CASE WHEN rn <= greatest(1, ceil(0.01 * n)) THEN gdp END) / sum(gdp) AS top_1pct_share,
       sum(CASE WHEN rn <= 1 THEN gdp END) / sum(gdp) AS top_1_share,
       sum(CASE WHEN rn <= 25 THEN gdp END) / sum(gdp) AS top_25_share,
       sum(CASE WHEN rn <= 100 THEN gdp END) / sum(gdp) AS top_100_share
FROM r GROUP BY year
"""

LEADER_SHARE_SQL = f"""
WITH panel AS ({AREA_OUTPUT_PANEL_SQL}),
  p AS (SELECT substr(area_key, 1, 2) AS parent_code, arg_min(area_key, (-gdp, area_key)) AS leader_key, max(gdp) / sum(gdp) AS leader_share
        FROM panel WHERE year = 2024 AND gdp IS NOT NULL GROUP BY 1)
SELECT parent_code, leader_key, leader_share, CAST(row_number() OVER (ORDER BY leader_share DESC, parent_code) AS INTEGER) AS rank
FROM p QUALIFY rank <= 14
"""

PARENT_LEADERBOARD_SQL = f"""
WITH rows AS (SELECT {_key('GeoFIPS', 5)} AS k, GeoName, * EXCLUDE (GeoFIPS, GeoName) FROM state_gdp WHERE LineCode = 3),
  parents AS (SELECT * FROM rows WHERE regexp_full_match(k, '[0-9]{{2}}000') AND k <> '00000' AND k NOT LIKE '9%'),
  long AS (SELECT GeoName, CAST(substr(yc, 2) AS INTEGER) AS year, {_num('raw')} AS v
           FROM (UNPIVOT parents ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yc VALUE raw)),
  latest AS (SELECT max(year) AS y FROM long WHERE v IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY v DESC, GeoName) AS INTEGER) AS rank, GeoName AS name, v / 1000 AS gdp_billions
FROM long, latest WHERE year = y AND v IS NOT NULL
"""

_SURVEY = f"""
  sk AS (SELECT {_key('state || county')} AS area_key, * FROM county_profile),
  survey AS (SELECT * FROM sk QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY NAME) = 1)
"""

SURVEY_COVERAGE_SQL = f"""
WITH {_SURVEY},
  uni AS (SELECT DISTINCT {_key('GeoFIPS')} AS area_key FROM income_extract),
  u AS (SELECT area_key FROM uni WHERE regexp_full_match(area_key, '[0-9]{{8}}') AND area_key NOT LIKE '%000000' AND area_key NOT LIKE '9%'),
  s AS (SELECT DISTINCT area_key FROM survey),
  b AS (SELECT coalesce(u.area_key, s.area_key) AS area_key, u.area_key IS NOT NULL AS in_u, s.area_key IS NOT NULL AS in_s
        FROM u FULL OUTER JOIN s ON u.area_key = s.area_key),
  g AS (SELECT substr(area_key, 1, 2) AS parent_code, count(*) FILTER (WHERE in_u) AS universe_areas,
               count(*) FILTER (WHERE in_s) AS surveyed_areas, count(*) FILTER (WHERE in_u AND in_s) AS in_universe FROM b GROUP BY 1)
SELECT parent_code, CAST(universe_areas AS BIGINT) AS universe_areas, CAST(surveyed_areas AS BIGINT) AS surveyed_areas,
       CAST(in_universe AS BIGINT) AS in_universe, CASE WHEN universe_areas > 0 THEN in_universe / universe_areas END AS coverage,
       surveyed_areas / (SELECT count(*) FROM s) AS share
FROM g
"""

# Survey variable codes and the measure names they become.
_SURVEY_MEASURES = [
    ("DP02_0066PE", "graduate_degree_pct"),
    ("DP02_0067PE", "high_school_or_higher_pct"),
    ("DP02_0068PE", "bachelors_or_higher_pct"),
    ("DP02_0084PE", "moved_from_different_area_pct"),
    ("DP02_0094PE", "foreign_born_pct"),
    ("DP02_0154PE", "broadband_pct"),
    ("DP03_0009PE", "unemployment_pct"),
    ("DP03_0024PE", "worked_from_home_pct"),
    ("DP03_0025E", "mean_commute_minutes"),
    ("DP03_0027PE", "management_science_arts_occupation_pct"),
    ("DP03_0041PE", "professional_scientific_industry_pct"),
    ("DP03_0062E", "median_household_income"),
    ("DP03_0128PE", "poverty_pct"),
    ("DP04_0089E", "median_home_value"),
    ("DP05_0018E", "median_age"),
    ("DP05_0001E", "survey_population"),
]
_MEASURE_LIST = ", ".join(name for _, name in _SURVEY_MEASURES)

_TYPED_ROWS = f"""
  typed AS (SELECT area_key, NAME AS name,
                   {", ".join(f"CASE WHEN ({_num(code)}) >= 0 THEN {_num(code)} END AS {name}" for code, name in _SURVEY_MEASURES)}
            FROM survey),
  long AS (SELECT area_key, measure, x FROM (UNPIVOT typed ON {_MEASURE_LIST} INTO NAME measure VALUE x) WHERE x IS NOT NULL)
"""

# The typed survey and its long form: one row per area and non-null measure.
_TYPED = f"{_SURVEY}, {_TYPED_ROWS}"

INGEST_SURVEY_PROFILES_SQL = f"WITH {_TYPED} SELECT * FROM typed"

DESCRIBE_MEASURES_SQL = f"""
WITH {_TYPED}
SELECT measure, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd,
       quantile_cont(x, 0.02) AS p02, quantile_cont(x, 0.98) AS p98,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.95) AS p95
FROM long GROUP BY measure
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_TYPED},
  m AS (SELECT measure, avg(x) AS mu, stddev_pop(x) AS sd FROM long GROUP BY measure)
SELECT area_key, measure, (x - mu) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS z FROM long JOIN m USING (measure)
"""

WINSORIZE_FEATURES_SQL = f"""
WITH {_TYPED},
  b AS (SELECT measure, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi FROM long GROUP BY measure)
SELECT area_key, measure, least(greatest(x, lo), hi) AS clipped FROM long JOIN b USING (measure)
"""

SURVEY_CORRELATION_MATRIX_SQL = f"""
WITH {_TYPED},
  names AS (SELECT DISTINCT measure FROM (UNPIVOT (SELECT * FROM typed LIMIT 0) ON {_MEASURE_LIST} INTO NAME measure VALUE x)
            UNION SELECT unnest([{", ".join(f"'{name}'" for _, name in _SURVEY_MEASURES)}])),
  pairs AS (SELECT a.measure AS measure_a, b.measure AS measure_b, a.x AS xa, b.x AS xb
            FROM long a JOIN long b USING (area_key)),
  agg AS (SELECT measure_a, measure_b, count(*) AS n,
                 CASE WHEN count(*) >= 3 AND var_pop(xa) > 0 AND var_pop(xb) > 0 THEN corr(xa, xb) END AS r
          FROM pairs GROUP BY measure_a, measure_b)
SELECT na.measure AS measure_a, nb.measure AS measure_b, coalesce(agg.n, 0) AS n, agg.r
FROM names na CROSS JOIN names nb
LEFT JOIN agg ON agg.measure_a = na.measure AND agg.measure_b = nb.measure
"""

EDUCATION_INCOME_WEIGHTED_CORR_SQL = f"""
WITH {_TYPED},
  r AS (SELECT bachelors_or_higher_pct AS x, median_household_income AS y, survey_population AS w FROM typed
        WHERE bachelors_or_higher_pct IS NOT NULL AND median_household_income IS NOT NULL
          AND survey_population IS NOT NULL AND survey_population > 0),
  m AS (SELECT count(*) AS n, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my,
               CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS raw_corr FROM r),
  s AS (SELECT sum(w * (x - mx) * (y - my)) AS sxy, sum(w * (x - mx) * (x - mx)) AS sxx, sum(w * (y - my) * (y - my)) AS syy FROM r, m)
SELECT n, raw_corr, CASE WHEN raw_corr IS NOT NULL THEN sxy / sqrt(sxx * syy) END AS weighted_corr FROM m, s
"""

EXTREMES_BY_YEAR_SQL = f"""
WITH {_INCOME_PANEL},
  r AS (SELECT year, area_key, income_index,
               row_number() OVER (PARTITION BY year ORDER BY income_index DESC, area_key) AS t,
               row_number() OVER (PARTITION BY year ORDER BY income_index ASC, area_key) AS b
        FROM panel WHERE income_index IS NOT NULL)
SELECT year, 'top' AS side, CAST(t AS INTEGER) AS position, area_key, income_index FROM r WHERE t <= 10
UNION ALL
SELECT year, 'bottom' AS side, CAST(b AS INTEGER) AS position, area_key, income_index FROM r WHERE b <= 10
"""

JOBS_GROWTH_TARGET_SQL = f"""
WITH rows AS ({_extract_rows('jobs_extract', '10')}),
  k AS (SELECT area_key, {_num('y2001')} AS jobs_2001, {_num('y2022')} AS jobs_2022 FROM rows),
  q AS (SELECT *, (ln(jobs_2022) - ln(jobs_2001)) / 21 AS raw_growth FROM k WHERE jobs_2001 > 0 AND jobs_2022 > 0 AND jobs_2001 >= 5000),
  b AS (SELECT quantile_cont(raw_growth, 0.01) AS lo, quantile_cont(raw_growth, 0.99) AS hi FROM q)
SELECT area_key, jobs_2001, jobs_2022, raw_growth, least(greatest(raw_growth, lo), hi) AS growth FROM q, b
"""

_MOB_ROWS = f"""
  mob AS (
    SELECT * FROM (
      SELECT area_key, min(parent_code) AS parent_code,
             avg(CASE WHEN year BETWEEN 2020 AND 2024 THEN income_index END) - avg(CASE WHEN year BETWEEN 1969 AND 1973 THEN income_index END) AS mobility,
             avg(CASE WHEN year BETWEEN 1969 AND 1973 THEN income_index END) AS start_index,
             max(CASE WHEN year = 2024 THEN population END) AS pop
      FROM panel GROUP BY area_key)
    WHERE pop >= 50000 AND mobility IS NOT NULL)
"""

# Larger areas with their smoothed mobility, start index and 2024 population.
_MOBILITY = f"{_INCOME_PANEL}, {_MOB_ROWS}"


MOBILITY_VARIANCE_EXPLAINED_SQL = f"""
WITH {_MOBILITY},
  m AS (SELECT *, greatest(pop, 1) AS w FROM mob),
  g AS (SELECT avg(mobility) AS mu, sum(w * mobility) / sum(w) AS wmu FROM m),
  grp AS (SELECT parent_code, count(*) AS n, avg(mobility) AS gm, sum(w) AS gw, sum(w * mobility) / sum(w) AS gwm FROM m GROUP BY parent_code),
  tot AS (SELECT sum((mobility - mu) ^ 2) AS sst, sum(w * (mobility - wmu) ^ 2) AS wsst FROM m, g),
  bet AS (SELECT sum(n * (gm - mu) ^ 2) AS ssb, sum(gw * (gwm - wmu) ^ 2) AS wssb FROM grp, g)
SELECT CAST((SELECT count(*) FROM grp) AS BIGINT) AS groups, CAST((SELECT count(*) FROM m) AS BIGINT) AS areas,
       CASE WHEN sst > 0 THEN ssb / sst END AS eta_squared, CASE WHEN wsst > 0 THEN wssb / wsst END AS weighted_eta_squared
FROM tot, bet
"""

INDEX_QUANTILE_BINS_SQL = f"""
WITH {_INCOME_PANEL},
  s AS (SELECT area_key, avg(CASE WHEN year BETWEEN 1969 AND 1973 THEN income_index END) AS start_index FROM panel GROUP BY area_key),
  v AS (SELECT * FROM s WHERE start_index IS NOT NULL),
  e AS (SELECT list_sort(list_distinct(quantile_cont(start_index, [0, 1/6, 2/6, 3/6, 4/6, 5/6, 1]))) AS edges FROM v),
  b AS (SELECT v.*, edges, greatest(1, len(list_filter(edges, lambda x: x < start_index))) AS bin FROM v, e)
SELECT area_key, start_index, CAST(bin AS INTEGER) AS bin, edges[bin] AS bin_lo, coalesce(edges[bin + 1], edges[bin]) AS bin_hi FROM b
"""

TOP_AREAS_WITH_OTHER_SQL = f"""
WITH {_POOLED},
  r AS (SELECT area_key, substr(area_key, 1, 2) AS parent_code, gdp FROM pooled
        WHERE year = 2024 AND gdp > 0 AND population IS NOT NULL AND substr(area_key, 1, 2) <> '11'),
  sh AS (SELECT *, gdp / sum(gdp) OVER (PARTITION BY parent_code) * 100 AS share FROM r),
  s AS (SELECT *, row_number() OVER (PARTITION BY parent_code ORDER BY share DESC, area_key) AS position FROM sh),
  t AS (SELECT parent_code, CAST(position AS INTEGER) AS position, area_key AS label, share FROM s WHERE position <= 10)
SELECT * FROM t
UNION ALL
SELECT parent_code, 11 AS position, 'other' AS label, greatest(0, 100 - sum(share)) AS share FROM t GROUP BY parent_code
"""

PREMIUM_DECOMPOSITION_SQL = f"""
WITH {_POOLED},
  r AS (SELECT area_key, substr(area_key, 1, 2) AS parent_code, gdp, population FROM pooled WHERE year = 2024 AND gdp IS NOT NULL AND population > 0),
  pooled_rate AS (SELECT sum(gdp) / sum(population) AS rate FROM r),
  par AS (SELECT parent_code, sum(gdp) AS pg, sum(population) AS pp FROM r GROUP BY parent_code),
  c AS (SELECT r.area_key, r.parent_code, (gdp - population * rate) / pp AS contribution, pg / pp - rate AS parent_premium
        FROM r JOIN par USING (parent_code), pooled_rate)
SELECT area_key, parent_code, contribution, parent_premium,
       CASE WHEN contribution > 0 THEN contribution / sum(CASE WHEN contribution > 0 THEN contribution END) OVER (PARTITION BY parent_code) END AS positive_share
FROM c
"""

BASELINE_TRAJECTORY_SQL = f"""
WITH {_INCOME_PANEL},
  per AS (SELECT area_key, max(CASE WHEN year = 1969 THEN 1 END) AS has_first, max(CASE WHEN year = 2024 THEN population END) AS pop,
                 avg(CASE WHEN year BETWEEN 1969 AND 1979 THEN income_index END) AS baseline FROM panel GROUP BY area_key),
  q AS (SELECT area_key, baseline FROM per WHERE has_first IS NOT NULL AND pop >= 75000),
  rows AS (SELECT p.area_key, p.year, p.income_index, q.baseline, p.income_index - q.baseline AS gap
           FROM panel p JOIN q USING (area_key) WHERE p.year >= 1979 AND p.income_index IS NOT NULL),
  fin AS (SELECT area_key, row_number() OVER (ORDER BY gap DESC, area_key) AS t, row_number() OVER (ORDER BY gap ASC, area_key) AS b
          FROM rows WHERE year = 2024 AND gap IS NOT NULL)
SELECT rows.*, CASE WHEN fin.t <= 8 THEN 'top' WHEN fin.b <= 8 THEN 'bottom' END AS final_group
FROM rows LEFT JOIN fin USING (area_key)
"""

CLASS_MOBILITY_SUMMARY_SQL = f"""
WITH {_MOBILITY},
  classes AS ({URBAN_CLASSES_SQL}),
  ranked AS (SELECT *, greatest(pop, 1) AS w, row_number() OVER (ORDER BY mobility DESC, area_key) AS pos FROM mob)
SELECT c.urban_code, min(c.urban_label) AS urban_label, count(*) AS areas, sum(w) AS total_weight,
       sum(w * mobility) / sum(w) AS weighted_mean, quantile_cont(mobility, 0.5) AS median,
       quantile_cont(mobility, 0.25) AS p25, quantile_cont(mobility, 0.75) AS p75,
       min(mobility) AS min, max(mobility) AS max, stddev_samp(mobility) AS sd,
       count(*) FILTER (WHERE pos <= 100) AS top100_members
FROM ranked JOIN classes c USING (area_key)
GROUP BY c.urban_code
"""

MOBILITY_TREND_LINE_SQL = f"""
WITH {_MOBILITY},
  r AS (SELECT * FROM mob WHERE start_index IS NOT NULL),
  fit AS (SELECT regr_slope(mobility, start_index) AS slope, regr_intercept(mobility, start_index) AS intercept,
                 min(start_index) AS lo, max(start_index) AS hi FROM r),
  grid AS (SELECT CAST(point AS INTEGER) AS point, lo + (point - 1) * (hi - lo) / 79.0 AS x, slope, intercept
           FROM fit, generate_series(1, 80) g(point))
SELECT point, x, intercept + slope * x AS y, slope, intercept FROM grid
"""

_MOBILITY_SURVEY = f"""
  {_MOBILITY},
  {_TYPED_ROWS},
  pairs AS (SELECT l.measure, m.mobility AS y, l.x FROM long l JOIN mob m USING (area_key))
"""

SURVEY_TARGET_CORRELATIONS_SQL = f"""
WITH {_SURVEY}, {_MOBILITY_SURVEY},
  c AS (SELECT measure, count(*) AS n,
               CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
        FROM pairs GROUP BY measure)
SELECT measure, n, r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, measure) AS INTEGER) AS abs_rank FROM c
"""

SPEARMAN_SCREEN_SQL = f"""
WITH {_SURVEY}, {_MOBILITY_SURVEY},
  ranked AS (SELECT measure,
                    rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2.0 AS rx,
                    rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2.0 AS ry
             FROM pairs),
  c AS (SELECT measure, count(*) AS n,
               CASE WHEN count(*) >= 3 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho
        FROM ranked GROUP BY measure)
SELECT measure, n, rho, CASE WHEN rho > 0 THEN 'positive' WHEN rho < 0 THEN 'negative' ELSE 'none' END AS direction FROM c
"""

PARENT_DISTRIBUTIONS_SQL = f"""
WITH {_POOLED}, {_MOB_ROWS},
  r AS (SELECT 'mobility' AS measure, parent_code, mobility AS x, greatest(pop, 1) AS w FROM mob
        UNION ALL
        SELECT 'gdp_per_head_2023', substr(area_key, 1, 2), gdp_per_head, population FROM pooled
        WHERE year = 2023 AND population >= 20000 AND substr(area_key, 1, 2) <> '11' AND gdp_per_head IS NOT NULL)
SELECT measure, parent_code, count(*) AS areas, sum(w) AS population, sum(w * x) / sum(w) AS weighted_mean,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75,
       min(x) AS min, max(x) AS max, stddev_samp(x) AS within_sd
FROM r GROUP BY measure, parent_code
"""

NEAREST_PEERS_SQL = f"""
WITH lb AS ({PARENT_LEADERBOARD_SQL}),
  pairs AS (SELECT a.name, b.name AS peer, a.gdp_billions, b.gdp_billions AS peer_gdp_billions,
                   abs(a.gdp_billions - b.gdp_billions) AS abs_diff,
                   row_number() OVER (PARTITION BY a.name ORDER BY abs(a.gdp_billions - b.gdp_billions), b.name) AS r
            FROM lb a JOIN lb b ON a.name <> b.name)
SELECT name, peer, gdp_billions, peer_gdp_billions, abs_diff, r = 1 AS closest FROM pairs WHERE r <= 3
"""

INEQUALITY_DECOMPOSITION_SQL = f"""
WITH {_INCOME_PANEL},
  r AS (SELECT *, population * income_per_head AS income FROM panel WHERE population > 0 AND income_per_head > 0),
  t AS (SELECT year, sum(income) AS total, sum(income) / sum(population) AS m, count(*) AS areas, min(income_per_head) = max(income_per_head) AS alike FROM r GROUP BY year),
  a AS (SELECT year, sum(income / total * ln(income_per_head / m)) AS theil FROM r JOIN t USING (year) GROUP BY year),
  p AS (SELECT year, parent_code, sum(income) AS income, sum(population) AS people FROM r GROUP BY ALL),
  b AS (SELECT year, count(*) AS parents, sum(income / total * ln(income / people / m)) AS between_parents FROM p JOIN t USING (year) GROUP BY year)
SELECT year, areas, parents, theil, between_parents, theil - between_parents AS within_parents, CASE WHEN NOT alike THEN between_parents / theil END AS between_share
FROM t JOIN a USING (year) JOIN b USING (year)
"""


def _totals(table: str, lines: str) -> str:
    cells = f"""SELECT *, {_num('raw')} AS v FROM (
        SELECT area_key, TableName, LineCode, CAST(substr(yc, 2) AS INTEGER) AS year, raw
        FROM (UNPIVOT (SELECT area_key, TableName, LineCode, coalesce(COLUMNS('^y[0-9]{{4}}$'), '') FROM ({_extract_rows(table, lines, leaf=False)}))
              ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yc VALUE raw))"""
    return f"""
      SELECT p.TableName AS source, p.LineCode AS line_code, substr(p.area_key, 1, 2) AS parent_code, p.year, p.v AS published,
             count(a.area_key) AS areas, count(a.area_key) - count(a.v) AS missing_areas, sum(a.v) AS areas_total
      FROM ({cells}) p LEFT JOIN ({cells}) a
        ON substr(a.area_key, 1, 2) = substr(p.area_key, 1, 2) AND a.area_key NOT LIKE '%000000' AND a.LineCode = p.LineCode AND a.year = p.year
      WHERE p.area_key LIKE '%000000' AND p.area_key <> '00000000' AND p.area_key NOT LIKE '9%' AND p.v IS NOT NULL
      GROUP BY ALL"""


PARENT_TOTAL_CHECK_SQL = f"""
SELECT *, published - areas_total AS gap, (published - areas_total) / nullif(published, 0) * 100 AS gap_pct
FROM ({_totals('income_extract', '1, 2')} UNION ALL {_totals('gdp_extract', '3')}
      UNION ALL {_totals('industry_extract', '1, 3, 6, 11, 12, 34, 35, 36, 45, 50, 59, 68, 75, 82, 83')})
"""

# Industry lines and the groups they form, in the order that settles ties.
_INDUSTRIES = [3, 6, 11, 12, 34, 35, 36, 45, 50, 59, 68, 75, 82, 83]
_GROUPS = {"knowledge_command": [45, 50, 59], "resource": [3, 6], "manufacturing": [12], "trade_logistics": [34, 35, 36], "education_health": [68], "leisure_amenity": [75], "government": [83]}
_FIRST_LARGEST = "CASE " + " ".join(f"WHEN group_{g} = engine_share THEN '{g}'" for g in _GROUPS) + " END"
_FIRST_INDUSTRY = "CASE " + " ".join(f"WHEN share_{n} = dominant_industry_share THEN {n}" for n in _INDUSTRIES) + " END"

INDUSTRY_COMPOSITION_SQL = f"""
WITH cells AS (SELECT area_key, year, LineCode, {_num('raw')} AS v FROM ({_long('industry_extract', '1, ' + ', '.join(map(str, _INDUSTRIES)))}) WHERE year IN (2001, 2024)),
  wide AS (SELECT area_key, year, max(v) FILTER (WHERE LineCode = 1) AS total_gdp_thousands,
                  {", ".join(f"max(v) FILTER (WHERE LineCode = {n}) AS v{n}" for n in _INDUSTRIES)} FROM cells GROUP BY ALL),
  shares AS (SELECT area_key, year, total_gdp_thousands, {", ".join(f"v{n} / total_gdp_thousands * 100 AS share_{n}" for n in _INDUSTRIES)} FROM wide WHERE total_gdp_thousands > 0),
  grouped AS (SELECT *, {", ".join(f"{' + '.join(f'coalesce(share_{n}, 0)' for n in own)} AS group_{g}" for g, own in _GROUPS.items())} FROM shares),
  best AS (SELECT *, greatest({", ".join(f"group_{g}" for g in _GROUPS)}) AS engine_share, greatest({", ".join(f"share_{n}" for n in _INDUSTRIES)}) AS dominant_industry_share FROM grouped)
SELECT *, {_FIRST_LARGEST} AS engine, {_FIRST_INDUSTRY} AS dominant_industry FROM best
"""

SPECIALIZATION_SQL = f"""
WITH c AS (SELECT * FROM ({INDUSTRY_COMPOSITION_SQL}) WHERE year = 2024),
  long AS (SELECT area_key, CAST(substr(line, 7) AS INTEGER) AS line, share FROM (UNPIVOT c ON {", ".join(f"share_{n}" for n in _INDUSTRIES)} INTO NAME line VALUE share)),
  gaps AS (SELECT area_key, line, share - avg(share) OVER (PARTITION BY line) AS gap FROM long)
SELECT area_key, line AS specialized_industry, gap AS specialization_gap FROM gaps QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY gap DESC, line) = 1
"""

ENGINE_MOBILITY_SUMMARY_SQL = f"""
WITH {_MOBILITY}, c AS (SELECT * FROM ({INDUSTRY_COMPOSITION_SQL}) WHERE year = 2024),
  m AS (SELECT *, greatest(pop, 1) AS w FROM mob JOIN c USING (area_key))
SELECT engine, count(*) AS areas, sum(w) AS total_weight, sum(w * mobility) / sum(w) AS weighted_mean, quantile_cont(mobility, 0.5) AS median,
       quantile_cont(mobility, 0.25) AS p25, quantile_cont(mobility, 0.75) AS p75, min(mobility) AS min, max(mobility) AS max, stddev_samp(mobility) AS sd,
       sum(w * engine_share) / sum(w) AS weighted_engine_share
FROM m GROUP BY engine
"""

AREA_SNAPSHOT_SQL = f"""
WITH {_TYPED}, s AS (SELECT t.*, g.gdp FROM typed t JOIN ({AREA_OUTPUT_PANEL_SQL}) g ON g.area_key = t.area_key AND g.year = 2023 WHERE survey_population > 0),
  p AS (SELECT substr(area_key, 1, 2) AS parent_code, sum(gdp) / sum(survey_population) AS parent_gdp_per_head FROM s GROUP BY 1)
SELECT s.area_key, s.name, s.survey_population, s.gdp, s.gdp / s.survey_population AS gdp_per_resident, s.bachelors_or_higher_pct, s.median_household_income, s.poverty_pct,
       p.parent_gdp_per_head, {_num('f.DP02_0068PE')} AS parent_degree_pct
FROM s JOIN p ON p.parent_code = substr(s.area_key, 1, 2) LEFT JOIN state_profile f ON f.state = p.parent_code
"""

ATLAS_BASE_SQL = f"""
WITH own AS (
    WITH {_INCOME_PANEL} SELECT area_key, min(area_name) AS area_name, min(parent_name) AS parent_name, max(population) FILTER (WHERE year = 2024) AS population_2024,
           max(income_per_head) FILTER (WHERE year = 2024) AS income_per_head_2024, avg(income_index) FILTER (WHERE year BETWEEN 1969 AND 1973) AS first_index,
           avg(income_index) FILTER (WHERE year BETWEEN 2020 AND 2024) AS last_index FROM panel GROUP BY area_key),
  long_windows AS ({WINDOW_BREAKOUTS_SQL}), survey AS ({INGEST_SURVEY_PROFILES_SQL}), snapshot AS ({AREA_SNAPSHOT_SQL})
SELECT o.area_key, o.area_name, o.parent_name, o.population_2024, o.income_per_head_2024, coalesce(l.index_start, o.first_index) AS start_index,
       coalesce(l.index_end, o.last_index) AS end_index, coalesce(l.change, o.last_index - o.first_index) AS mobility, l.volatility, l.high_volatility,
       s.bachelors_or_higher_pct, n.gdp_per_resident
FROM own o LEFT JOIN long_windows l USING (area_key) LEFT JOIN survey s USING (area_key) LEFT JOIN snapshot n USING (area_key)
WHERE o.population_2024 >= 50000 AND o.last_index - o.first_index IS NOT NULL
"""

_CONDITIONS = ["start_index", "people", *(f"group_{g}" for g in _GROUPS)]

PEER_BENCHMARK_SQL = f"""
WITH {_MOBILITY},
  people AS (SELECT area_key, ln(avg(population)) AS people FROM panel WHERE year BETWEEN 1969 AND 1973 GROUP BY area_key HAVING avg(population) > 0),
  c AS (SELECT * FROM ({INDUSTRY_COMPOSITION_SQL}) WHERE year = 2001),
  r AS (SELECT area_key, mobility, {", ".join(_CONDITIONS)} FROM mob JOIN people USING (area_key) JOIN c USING (area_key)),
  z AS (SELECT area_key, mobility, [{", ".join(f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1)" for c in _CONDITIONS)}] AS z FROM r),
  near AS (SELECT a.area_key, b.area_key AS peer, b.mobility AS m, list_distance(a.z, b.z) AS d FROM z a JOIN z b ON a.area_key <> b.area_key
           QUALIFY row_number() OVER (PARTITION BY a.area_key ORDER BY d, b.area_key) <= 10),
  s AS (SELECT area_key, count(*) AS peers, avg(d) AS peer_distance, avg(m) AS peer_mobility, first(peer ORDER BY m DESC, peer) AS best_peer FROM near GROUP BY area_key)
SELECT z.area_key, z.mobility, coalesce(peers, 0) AS peers, peer_distance, peer_mobility, z.mobility - peer_mobility AS mobility_gap, best_peer FROM z LEFT JOIN s USING (area_key)
"""


def _density(rows: str, value: str, low: str, high: str, bandwidth: str, first: int) -> str:
    """Trimmed rows per class and their densities on 320 points; ``rows`` has ``urban_code`` and ``value``."""
    return f"""
  rows AS ({rows}),
  q AS (SELECT urban_code, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.75) AS q3 FROM rows GROUP BY urban_code),
  far AS (SELECT r.*, n, q3 > q1 AS spread, {value} < q1 - 3 * (q3 - q1) OR {value} > q3 + 3 * (q3 - q1) AS far FROM rows r JOIN q USING (urban_code)),
  kept AS (SELECT urban_code, {value} AS v FROM (SELECT *, count(*) FILTER (WHERE far) OVER (PARTITION BY urban_code) AS k FROM far)
           WHERE NOT (far AND spread AND k <= greatest(2, floor(0.05 * n)))),
  g AS (SELECT {low} AS low, {high} AS high, {bandwidth} AS h FROM (
          SELECT quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.98) AS p98, quantile_cont(v, 0.99) AS p99, stddev_pop(v) AS sd, min(v) AS least, max(v) AS most FROM kept)),
  grid AS (SELECT i + {first} AS point, low + i * (high - low) / 319 AS x, h FROM g, range(320) t(i)),
  d AS (SELECT urban_code, point, x, sum(exp(0 - (x - v) * (x - v) / h / h / 2)) AS d FROM kept, grid GROUP BY ALL),
  dense AS (SELECT urban_code, point, x, d / nullif(max(d) OVER (PARTITION BY urban_code), 0) * 0.82 AS density FROM d)"""


GROUPED_DENSITY_SQL = f"""
WITH {_MOBILITY}, {_density(f"SELECT urban_code, mobility FROM mob JOIN ({URBAN_CLASSES_SQL}) USING (area_key)", "mobility",
                            "p01 - greatest(2.5, 0.08 * (p99 - p01))", "p99 + greatest(2.5, 0.08 * (p99 - p01))", "greatest(1.6, least(4, 0.35 * sd))", 1)}
SELECT urban_code, point, x, coalesce(density, 0) AS density FROM dense
"""

_LOW, _HIGH = "CASE WHEN p01 = p98 THEN least ELSE p01 END", "CASE WHEN p01 = p98 THEN most ELSE p98 END"

URBAN_OUTPUT_DENSITY_SQL = f"""
WITH {_density(f"SELECT urban_code, gdp_per_resident FROM ({AREA_SNAPSHOT_SQL}) JOIN ({URBAN_CLASSES_SQL}) USING (area_key) WHERE survey_population >= 20000", "gdp_per_resident",
               f"greatest(0, {_LOW} - greatest(2000, 0.05 * ({_HIGH} - {_LOW})))", f"{_HIGH} + greatest(2000, 0.05 * ({_HIGH} - {_LOW}))", "greatest(2500, least(12000, 0.35 * sd))", 0)},
  own AS (SELECT urban_code, count(*) AS areas, quantile_cont(v, 0.5) AS median FROM kept GROUP BY urban_code)
SELECT urban_code, point, x, density, areas, median, median - (SELECT quantile_cont(v, 0.5) FROM kept) AS median_gap
FROM dense JOIN own USING (urban_code) WHERE density IS NOT NULL
"""

MATCH_AREA_NAMES_SQL = f"""
WITH areas AS (
  SELECT area_key, regexp_replace(split_part(min(GeoName), ',', 1), ' County$', '') AS clean_name
  FROM (SELECT {_key('GeoFIPS')} AS area_key, GeoName FROM income_extract)
  WHERE regexp_full_match(area_key, '[0-9]{{8}}') AND area_key NOT LIKE '%000000' AND area_key NOT LIKE '9%'
  GROUP BY area_key
)
SELECT parent_code, pattern, min(area_key) AS area_key, arg_min(clean_name, area_key) AS clean_name
FROM (SELECT DISTINCT parent_code, pattern FROM name_patterns) JOIN areas
  ON substr(area_key, 1, 2) = parent_code AND contains(lower(clean_name), lower(trim(pattern)))
GROUP BY parent_code, pattern
"""

ORACLES: dict[str, str] = {
    "match_area_names": MATCH_AREA_NAMES_SQL,
    "inequality_decomposition": INEQUALITY_DECOMPOSITION_SQL,
    "parent_total_check": PARENT_TOTAL_CHECK_SQL,
    "industry_composition": INDUSTRY_COMPOSITION_SQL,
    "specialization": SPECIALIZATION_SQL,
    "engine_mobility_summary": ENGINE_MOBILITY_SUMMARY_SQL,
    "area_snapshot": AREA_SNAPSHOT_SQL,
    "atlas_base": ATLAS_BASE_SQL,
    "peer_benchmark": PEER_BENCHMARK_SQL,
    "grouped_density": GROUPED_DENSITY_SQL,
    "urban_output_density": URBAN_OUTPUT_DENSITY_SQL,
    "area_output_panel": AREA_OUTPUT_PANEL_SQL,
    "benchmark_index_panel": BENCHMARK_INDEX_PANEL_SQL,
    "pooled_index_panel": POOLED_INDEX_PANEL_SQL,
    "window_breakouts": WINDOW_BREAKOUTS_SQL,
    "endpoint_breakouts": ENDPOINT_BREAKOUTS_SQL,
    "baseline_trajectory": BASELINE_TRAJECTORY_SQL,
    "urban_classes": URBAN_CLASSES_SQL,
    "output_concentration": OUTPUT_CONCENTRATION_SQL,
    "leader_share": LEADER_SHARE_SQL,
    "parent_leaderboard": PARENT_LEADERBOARD_SQL,
    "survey_coverage": SURVEY_COVERAGE_SQL,
    "extremes_by_year": EXTREMES_BY_YEAR_SQL,
    "jobs_growth_target": JOBS_GROWTH_TARGET_SQL,
    "mobility_variance_explained": MOBILITY_VARIANCE_EXPLAINED_SQL,
    "index_quantile_bins": INDEX_QUANTILE_BINS_SQL,
    "top_areas_with_other": TOP_AREAS_WITH_OTHER_SQL,
    "premium_decomposition": PREMIUM_DECOMPOSITION_SQL,
    "ingest_survey_profiles": INGEST_SURVEY_PROFILES_SQL,
    "describe_measures": DESCRIBE_MEASURES_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "winsorize_features": WINSORIZE_FEATURES_SQL,
    "survey_correlation_matrix": SURVEY_CORRELATION_MATRIX_SQL,
    "education_income_weighted_corr": EDUCATION_INCOME_WEIGHTED_CORR_SQL,
    "class_mobility_summary": CLASS_MOBILITY_SUMMARY_SQL,
    "mobility_trend_line": MOBILITY_TREND_LINE_SQL,
    "survey_target_correlations": SURVEY_TARGET_CORRELATIONS_SQL,
    "spearman_screen": SPEARMAN_SCREEN_SQL,
    "parent_distributions": PARENT_DISTRIBUTIONS_SQL,
    "nearest_peers": NEAREST_PEERS_SQL,
}

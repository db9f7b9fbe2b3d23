"""Reference SQL (DuckDB) for the reporting jobs, over the landed input tables."""

from epiforge.plans.sql_fragments import DIMENSION_CTES, STATEMENT_CTES, count, resolve_cte

_DAILY = f"""{STATEMENT_CTES},
daily AS (
  SELECT id_disease, id_country, _date,
         CAST(confirmed - lag(confirmed) OVER w AS BIGINT) AS new_confirmed,
         CAST(deaths - lag(deaths) OVER w AS BIGINT) AS new_deaths
  FROM facts WINDOW w AS (PARTITION BY id_disease, id_country ORDER BY _date)
),
latest AS (
  SELECT f.id_disease, d.name AS disease, f.id_country, c.name AS country, f._date AS last_date,
         f.confirmed, f.deaths, f.recovered, f.active
  FROM (SELECT *, row_number() OVER (PARTITION BY id_disease, id_country ORDER BY _date DESC) AS rk FROM facts) f
  LEFT JOIN disease d ON d.id_disease = f.id_disease
  LEFT JOIN country c ON c.id_country = f.id_country
  WHERE rk = 1
)"""

DAILY_NEW_CASES_SQL = f"WITH {_DAILY} SELECT * FROM daily"

ROLLING_7DAY_NEW_CASES_SQL = f"""WITH {_DAILY}
SELECT id_disease, id_country, _date,
       avg(new_confirmed) OVER w AS avg_new_confirmed,
       CAST(count(new_confirmed) OVER w AS INTEGER) AS days_reported
FROM daily
WINDOW w AS (PARTITION BY id_disease, id_country ORDER BY _date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

LATEST_TOTALS_BY_COUNTRY_SQL = f"WITH {_DAILY} SELECT * FROM latest"

WEEKLY_TOTALS_BY_CONTINENT_SQL = f"""WITH {_DAILY},
weekly AS (
  SELECT *, CAST(date_trunc('week', _date) AS DATE) AS week_start FROM facts
),
last_of_week AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_disease, id_country, week_start ORDER BY _date DESC) AS rk
                 FROM weekly) w WHERE rk = 1
)
SELECT ct.name AS continent, l.id_disease, l.week_start,
       CAST(sum(l.confirmed) AS DECIMAL(30,0)) AS confirmed, CAST(sum(l.deaths) AS DECIMAL(30,0)) AS deaths,
       CAST(count(*) AS BIGINT) AS countries
FROM last_of_week l JOIN country c ON c.id_country = l.id_country JOIN continent ct ON ct.id_continent = c.id_continent
GROUP BY ct.name, l.id_disease, l.week_start"""

TOTALS_BY_REGION_AND_DAY_SQL = f"""WITH {_DAILY}
SELECT r.name AS region, f.id_disease, f._date,
       CAST(sum(f.confirmed) AS DECIMAL(30,0)) AS confirmed, CAST(sum(f.deaths) AS DECIMAL(30,0)) AS deaths,
       CAST(sum(f.recovered) AS DECIMAL(30,0)) AS recovered, CAST(sum(f.active) AS DECIMAL(30,0)) AS active,
       CAST(count(*) AS BIGINT) AS countries
FROM facts f JOIN country c ON c.id_country = f.id_country JOIN region r ON r.id_region = c.id_region
GROUP BY r.name, f.id_disease, f._date"""

TOTALS_BY_CLIMATE_TYPE_SQL = f"""WITH {_DAILY}
SELECT ct.name AS climate, l.id_disease,
       CAST(sum(l.confirmed) AS DECIMAL(30,0)) AS confirmed, CAST(sum(l.deaths) AS DECIMAL(30,0)) AS deaths,
       CAST(count(DISTINCT l.id_country) AS BIGINT) AS countries
FROM latest l JOIN bridge b ON b.id_country = l.id_country JOIN climat_type ct ON ct.id_climat_type = b.id_climat_type
GROUP BY ct.name, l.id_disease"""

CASE_FATALITY_BY_COUNTRY_SQL = f"""WITH {_DAILY}
SELECT id_disease, id_country,
       CASE WHEN confirmed IS NOT NULL AND confirmed <> 0 AND deaths IS NOT NULL
            THEN CAST(deaths AS DOUBLE) / CAST(confirmed AS DOUBLE) END AS fatality
FROM latest"""

CASES_PER_MILLION_SQL = f"""WITH {_DAILY}
SELECT l.id_disease, l.id_country,
       CAST(l.confirmed AS DOUBLE) * 1000000.0 / CAST(c.population AS DOUBLE) AS confirmed_per_million,
       CAST(l.deaths AS DOUBLE) * 1000000.0 / CAST(c.population AS DOUBLE) AS deaths_per_million
FROM latest l LEFT JOIN country c ON c.id_country = l.id_country"""

TOP_COUNTRIES_BY_DAY_SQL = f"""WITH {_DAILY}
SELECT id_disease, _date, rank, id_country, confirmed FROM (
  SELECT id_disease, _date, CAST(row_number() OVER (PARTITION BY id_disease, _date
                                   ORDER BY confirmed DESC, id_country) AS INTEGER) AS rank,
         id_country, confirmed
  FROM facts WHERE confirmed IS NOT NULL) t
WHERE rank <= 10"""

PEAK_DAY_BY_COUNTRY_SQL = f"""WITH {_DAILY}
SELECT id_disease, id_country, peak_date, peak_new_confirmed FROM (
  SELECT id_disease, id_country, _date AS peak_date, new_confirmed AS peak_new_confirmed,
         row_number() OVER (PARTITION BY id_disease, id_country ORDER BY new_confirmed DESC, _date) AS rk
  FROM daily WHERE new_confirmed IS NOT NULL) t
WHERE rk = 1"""

CUMULATIVE_DECREASE_REPORT_SQL = f"""WITH {_DAILY}
SELECT id_disease, id_country, _date, 'confirmed' AS measure, CAST(-new_confirmed AS BIGINT) AS "drop"
FROM daily WHERE new_confirmed < 0
UNION ALL
SELECT id_disease, id_country, _date, 'deaths', CAST(-new_deaths AS BIGINT) FROM daily WHERE new_deaths < 0"""

REPORTING_GAPS_SQL = f"""WITH {_DAILY}
SELECT id_disease, id_country, CAST(prev + 1 AS DATE) AS gap_start, CAST(_date - 1 AS DATE) AS gap_end,
       CAST(_date - prev - 1 AS INTEGER) AS days
FROM (SELECT id_disease, id_country, _date, lag(_date) OVER (PARTITION BY id_disease, id_country ORDER BY _date) AS prev
      FROM facts) t
WHERE _date - prev > 1"""

OUTBREAK_TOTALS_OVER_TIME_SQL = f"""WITH {STATEMENT_CTES},
placed AS (
  SELECT f.*, a.area FROM facts f JOIN country c ON c.id_country = f.id_country JOIN continent n ON n.id_continent = c.id_continent
  CROSS JOIN LATERAL (SELECT unnest([n.name, 'world']) AS area) a
),
dates AS (SELECT DISTINCT id_disease, _date FROM facts),
counted AS (
  SELECT d.id_disease, p.area, d._date, p.id_country, arg_max(p._date, p._date) AS last_date,
         arg_max({{'v': p.confirmed}}, p._date).v AS confirmed, arg_max({{'v': p.deaths}}, p._date).v AS deaths
  FROM dates d JOIN placed p ON p.id_disease = d.id_disease AND p._date <= d._date
  GROUP BY d.id_disease, p.area, d._date, p.id_country
)
SELECT id_disease, area, _date, CAST(sum(confirmed) AS DECIMAL(30,0)) AS confirmed, CAST(sum(deaths) AS DECIMAL(30,0)) AS deaths,
       count(*) AS countries, count(*) FILTER (last_date = _date) AS reporting
FROM counted GROUP BY ALL"""

TESTING_BY_COUNTRY_SQL = f"""WITH {DIMENSION_CTES},
{resolve_cte('SELECT country AS place FROM covid_summary')},
rows AS (SELECT source_file, country AS place, {count('total_confirmed')} AS confirmed, {count('total_tests')} AS tests FROM covid_summary)
SELECT r.source_file, CAST(c.id_country AS INTEGER) AS id_country, CAST(sum(r.confirmed) AS DECIMAL(30,0)) AS confirmed, CAST(sum(r.tests) AS DECIMAL(30,0)) AS tests,
       CASE WHEN sum(r.tests) <> 0 THEN CAST(sum(r.confirmed) AS DOUBLE) / CAST(sum(r.tests) AS DOUBLE) END AS positivity,
       CAST(sum(r.tests) AS DOUBLE) * 1000000 / max(c.population) AS tests_per_million
FROM rows r JOIN codes ON codes.place = r.place JOIN country_ids i ON i.iso_code = codes.iso_code JOIN country c ON c.id_country = i.id_country
WHERE r.confirmed IS NOT NULL AND r.tests IS NOT NULL
GROUP BY r.source_file, c.id_country"""

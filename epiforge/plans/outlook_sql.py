"""Reference SQL (DuckDB) for the outlook jobs, over the landed input tables."""

from epiforge.plans.analytics_sql import DAILY_NEW_CASES_SQL
from epiforge.plans.sql_fragments import DIMENSION_CTES, STATEMENT_CTES

NEARBY_CASE_LOAD_SQL = f"""WITH {DIMENSION_CTES},
daily AS ({DAILY_NEW_CASES_SQL}),
near AS (
  SELECT a.id_country, b.id_country AS other, b.population
  FROM country a JOIN country b ON a.id_country <> b.id_country
  WHERE greatest(abs(a.latitude), abs(b.latitude)) <= 90 AND greatest(abs(a.longitude), abs(b.longitude)) <= 180
    AND 6371 * 2 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 2000
),
own AS (
  SELECT f.id_disease, f.id_country, f._date, sum(w.new_confirmed) AS own_cases
  FROM daily f LEFT JOIN daily w ON w.id_disease = f.id_disease AND w.id_country = f.id_country AND w._date BETWEEN f._date - 6 AND f._date
  GROUP BY ALL
),
other AS (
  SELECT f.id_disease, f.id_country, f._date, n.other, any_value(n.population) AS population, sum(w.new_confirmed) AS cases
  FROM daily f JOIN near n ON n.id_country = f.id_country
  JOIN daily w ON w.id_disease = f.id_disease AND w.id_country = n.other AND w._date BETWEEN f._date - 6 AND f._date AND w.new_confirmed IS NOT NULL
  GROUP BY f.id_disease, f.id_country, f._date, n.other
)
SELECT o.id_disease, o.id_country, o._date, CAST(any_value(o.own_cases) AS DECIMAL(30,0)) AS own_cases, count(x.other) AS neighbours,
       CAST(sum(x.cases) AS DECIMAL(30,0)) AS nearby_cases, CAST(sum(x.cases) AS DOUBLE) * 1000000 / CAST(sum(x.population) AS DOUBLE) AS nearby_per_million
FROM own o LEFT JOIN other x ON x.id_disease = o.id_disease AND x.id_country = o.id_country AND x._date = o._date
GROUP BY o.id_disease, o.id_country, o._date"""

# Every tested week has its own trend line, fitted to all weeks before it.
FORECAST_ACCURACY_SQL = f"""WITH {STATEMENT_CTES},
last_reports AS (
  SELECT id_disease, id_country, CAST(date_trunc('week', _date) AS DATE) AS week, CAST(arg_max(confirmed, _date) AS DOUBLE) AS total
  FROM facts WHERE confirmed IS NOT NULL GROUP BY ALL
),
weekly AS (
  SELECT * FROM (
    SELECT id_disease, id_country, week, (total - lag(total) OVER w) / ((week - lag(week) OVER w) / 7) AS y
    FROM last_reports WINDOW w AS (PARTITION BY id_disease, id_country ORDER BY week))
  WHERE y IS NOT NULL
),
earlier AS (
  SELECT t.id_disease, t.id_country, t.week, t.y AS actual, e.y, (e.week - t.week) / 7 AS x, pow(2, (e.week - t.week) / 28) AS weight
  FROM weekly t JOIN weekly e ON e.id_disease = t.id_disease AND e.id_country = t.id_country AND e.week < t.week
),
means AS (
  SELECT id_disease, id_country, week, arg_max(y, x) AS last, sum(weight * x) / sum(weight) AS mx, sum(weight * y) / sum(weight) AS my
  FROM earlier GROUP BY id_disease, id_country, week HAVING count(*) >= 2
),
forecasts AS (
  SELECT id_disease, any_value(actual) AS actual, greatest(any_value(last), 0) AS repeated,
         greatest(any_value(my) - any_value(mx) * sum(weight * (x - mx) * (y - my)) / sum(weight * (x - mx) * (x - mx)), 0) AS forecast
  FROM means JOIN earlier USING (id_disease, id_country, week) GROUP BY id_disease, id_country, week
)
SELECT id_disease, count(*) AS tests, avg(abs(forecast - actual)) AS forecast_error, avg(abs(repeated - actual)) AS repeat_error, avg(forecast - actual) AS bias
FROM forecasts GROUP BY id_disease"""

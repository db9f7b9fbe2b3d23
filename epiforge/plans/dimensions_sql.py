"""Reference SQL (DuckDB) for the dimension jobs, over the landed input tables."""

from epiforge.plans.sql_fragments import DIMENSION_CTES, norm, title

BUILD_DISEASE_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM disease"

BUILD_CLIMAT_TYPE_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM climat_type"

BUILD_REGION_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM region"

BUILD_GDP_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM gdp"

BUILD_COUNTRY_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM country"

BUILD_COUNTRY_CLIMAT_TYPE_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM bridge"

LIST_COUNTRIES_SQL = f"""WITH {DIMENSION_CTES}
SELECT id_country, name, iso_code, population, CAST(pib AS DOUBLE) AS pib, latitude, longitude,
       id_continent, id_region
FROM country"""

REGION_KEY_MISMATCHES_SQL = f"""WITH names AS (
  SELECT DISTINCT {norm('name.common')} AS country FROM country_payload
), titled AS (
  SELECT country, {title('country')} AS title_cased FROM names WHERE country IS NOT NULL AND country <> ''
)
SELECT a.name AS key, t.country, t.title_cased
FROM country_attributes a JOIN titled t ON lower(a.name) = t.country
WHERE NOT EXISTS (SELECT 1 FROM titled t2 WHERE t2.title_cased = a.name)"""

UNMATCHED_DIMENSION_KEYS_SQL = f"""WITH {DIMENSION_CTES},
firsts AS (
  SELECT pos, {norm('continents[1]')} AS value FROM country_payload WHERE len(continents) > 0
),
elements AS (
  SELECT name, lower(unnest(climat)) AS value FROM country_attributes
)
SELECT 'continent' AS kind, value, CAST(count(DISTINCT pos) AS BIGINT) AS records
FROM firsts WHERE value IS NOT NULL AND value NOT IN (SELECT name FROM continent)
GROUP BY value
UNION ALL
SELECT 'climate' AS kind, value, CAST(count(DISTINCT name) AS BIGINT) AS records
FROM elements WHERE value IS NOT NULL AND value NOT IN (SELECT lower(name) FROM climat_type)
GROUP BY value"""

INSERT_IGNORE_CONTINENTS_SQL = f"""WITH {DIMENSION_CTES},
new_names AS (
  SELECT {norm('continents[1]')} AS name, min(pos) AS pos FROM country_payload
  WHERE length({norm('continents[1]')}) BETWEEN 1 AND 50 GROUP BY 1
)
SELECT CAST(id_continent AS INTEGER) AS id_continent, name FROM continent
UNION ALL
SELECT CAST(7 + row_number() OVER (ORDER BY pos) AS INTEGER), name FROM new_names WHERE name NOT IN (SELECT name FROM continent)"""

"""Reusable pieces of the reference SQL (DuckDB dialect) that states what the jobs return.

Each job module keeps, beside its Spark code, a SQL constant computing the
same result straight from the landed tables; the tests run both and compare.
These helpers build the repeated expressions and common table expressions.
"""

from __future__ import annotations

# Unicode white space (the White_Space property): ASCII space/controls, NEL and all separators.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def strip(x: str) -> str:
    """SQL: remove leading and trailing Unicode white space."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def norm(x: str) -> str:
    """SQL: strip, then lower-case."""
    return f"lower({strip(x)})"


def count(x: str) -> str:
    """SQL: lenient count parse (trim spaces, decimal, truncate, 64-bit or NULL)."""
    return f"TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,18))) AS BIGINT)"


def iso_date(x: str) -> str:
    """SQL: yyyy-MM-dd text to DATE, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
    )


def title(x: str) -> str:
    """SQL: capitalise the first letter of every maximal run of letters."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') "
        "THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '')"
    )


# The seven continents with their ids.
CONTINENT_CTE = """continent AS (
  SELECT * FROM (VALUES (1, 'africa'), (2, 'antarctica'), (3, 'asia'), (4, 'europe'),
                        (5, 'north america'), (6, 'oceania'), (7, 'south america')) t(id_continent, name)
)"""

DISEASE_CTE = """disease AS (
  SELECT CAST(id AS INTEGER) AS id_disease, lower(name) AS name, is_pandemic FROM disease_catalog
)"""

CLIMAT_TYPE_CTE = """climat_type AS (
  SELECT CAST(pos + 1 AS INTEGER) AS id_climat_type, name, description FROM climate_types
)"""

REGION_CTE = f"""region AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS id_region, name
  FROM (SELECT DISTINCT {norm('region')} AS name FROM country_attributes) r
  WHERE name IS NOT NULL AND name <> ''
)"""

GDP_CTE = """gdp AS (
  SELECT country AS iso_code,
         TRY_CAST(round(CAST(arg_max(gdp_nominal, pos) AS DECIMAL(27,11)) * 1000000000, 2) AS DECIMAL(18,2)) AS pib
  FROM gdp_payload
  WHERE country IS NOT NULL AND country <> '' AND gdp_nominal IS NOT NULL
  GROUP BY country
)"""

COUNTRY_CTE = f"""flat AS (
  SELECT pos, {norm('name.common')} AS name, {strip('cca3')} AS iso_code, population,
         {norm('continents[1]')} AS continent,
         CASE WHEN len(latlng) >= 2 THEN latlng[1] END AS latitude,
         CASE WHEN len(latlng) >= 2 THEN latlng[2] END AS longitude
  FROM country_payload
),
attr_region AS (
  SELECT a.name AS attr_key, max(r.id_region) AS id_region
  FROM country_attributes a JOIN region r ON {norm('a.region')} = r.name
  GROUP BY a.name
),
country AS (
  SELECT CAST(row_number() OVER (ORDER BY f.pos) AS INTEGER) AS id_country, f.name, f.iso_code,
         CAST(f.population AS BIGINT) AS population, g.pib, f.latitude, f.longitude,
         CAST(c.id_continent AS INTEGER) AS id_continent, CAST(ar.id_region AS INTEGER) AS id_region
  FROM flat f
  LEFT JOIN gdp g ON g.iso_code = f.iso_code
  LEFT JOIN attr_region ar ON ar.attr_key = {title('f.name')}
  LEFT JOIN continent c ON c.name = f.continent
  WHERE f.name IS NOT NULL AND f.name <> '' AND f.iso_code IS NOT NULL AND f.iso_code <> ''
    AND f.population IS NOT NULL AND f.population <> 0
    AND f.latitude IS NOT NULL AND f.latitude <> 0
    AND f.longitude IS NOT NULL AND f.longitude <> 0
    AND g.pib IS NOT NULL AND g.pib <> 0
    AND ar.id_region IS NOT NULL AND c.id_continent IS NOT NULL
)"""

BRIDGE_CTE = """bridge AS (
  SELECT DISTINCT CAST(cl.id_climat_type AS INTEGER) AS id_climat_type, CAST(co.id_country AS INTEGER) AS id_country
  FROM (SELECT lower(name) AS cname, lower(unnest(climat)) AS lname FROM country_attributes) p
  JOIN (SELECT name, max(id_country) AS id_country FROM country GROUP BY name) co ON co.name = p.cname
  JOIN (SELECT lower(name) AS lname, max(id_climat_type) AS id_climat_type FROM climat_type GROUP BY 1) cl
    ON cl.lname = p.lname
)"""

# All dimension CTEs in dependency order.
DIMENSION_CTES = ",\n".join(
    [CONTINENT_CTE, DISEASE_CTE, CLIMAT_TYPE_CTE, REGION_CTE, GDP_CTE, COUNTRY_CTE, BRIDGE_CTE]
)


def resolve_cte(places_sql: str) -> str:
    """CTEs ``codes(place, iso_code)`` for the distinct texts of ``places_sql`` (one column ``place``)."""
    return f"""places AS (SELECT DISTINCT place FROM ({places_sql}) p0),
normal AS (SELECT place, {norm('place')} AS n FROM places),
alias_match AS (
  SELECT nn.n, a.iso_code, a.priority, a.is_regex
  FROM (SELECT DISTINCT n FROM normal WHERE n IS NOT NULL AND n <> '') nn
  JOIN name_aliases a
    ON (NOT a.is_regex AND a.pattern = nn.n) OR (a.is_regex AND regexp_matches(nn.n, a.pattern))
),
best AS (
  SELECT n, iso_code FROM (
    SELECT n, iso_code, row_number() OVER (PARTITION BY n ORDER BY priority, is_regex, iso_code) AS rk
    FROM alias_match) m
  WHERE rk = 1
),
codes AS (SELECT normal.place, best.iso_code FROM normal LEFT JOIN best ON best.n = normal.n),
country_ids AS (SELECT iso_code, max(id_country) AS id_country FROM country GROUP BY iso_code)"""


# Feed layouts: feed -> (table, place column, measures as (fact name, source column), member filter).
FEEDS = {
    "covid": ("covid_daily", "country_region",
              [("confirmed", "confirmed"), ("deaths", "deaths"), ("recovered", "recovered"), ("active", "active")],
              "ends_with(source_file, '.csv')"),
    "h1n1": ("h1n1_reports", "country", [("confirmed", "cumulative_cases"), ("deaths", "cumulative_deaths")], "TRUE"),
    "sars": ("sars_reports", "country",
             [("confirmed", "cumulative_cases"), ("deaths", "deaths"), ("recovered", "recovered")], "TRUE"),
    "monkeypox": ("mpox_reports", "location", [("confirmed", "total_cases"), ("deaths", "total_deaths")], "TRUE"),
}


def parsed_feed_sql(feed: str) -> str:
    """SQL: one feed's rows of read members, parsed (``_date``, ``place``, measures)."""
    table, place, measures, member = FEEDS[feed]
    cols = ", ".join(f"{count(src)} AS {m}" for m, src in measures)
    return f"SELECT {iso_date('date')} AS _date, {place} AS place, {cols} FROM {table} WHERE {member}"


def clean_feed_sql(feed: str) -> str:
    """SQL: the roll-up of one feed, as a standalone query."""
    table, place, measures, member = FEEDS[feed]
    sums = ", ".join(f"CAST(sum(r.{m}) AS BIGINT) AS {m}" for m, _ in measures)
    present = " AND ".join(f"r.{m} IS NOT NULL" for m, _ in measures)
    return f"""WITH {DIMENSION_CTES},
{resolve_cte(f'SELECT {place} AS place FROM {table}')},
raw AS ({parsed_feed_sql(feed)})
SELECT r._date, CAST(i.id_country AS INTEGER) AS id_country,
       CAST((SELECT min(id_disease) FROM disease WHERE name = '{feed}') AS INTEGER) AS id_disease,
       {sums}
FROM raw r JOIN codes c ON c.place = r.place JOIN country_ids i ON i.iso_code = c.iso_code
WHERE r._date IS NOT NULL AND {present}
GROUP BY r._date, i.id_country"""


FEED_PLACES_SQL = """SELECT country_region AS place FROM covid_daily
UNION ALL SELECT country FROM h1n1_reports
UNION ALL SELECT country FROM sars_reports
UNION ALL SELECT location FROM mpox_reports"""


def _feed_facts(feed: str) -> str:
    table, place, measures, member = FEEDS[feed]
    present = dict(measures)
    cols = []
    for m in ("confirmed", "deaths", "recovered", "active", "total_tests"):
        if m in present:
            cols.append(f"CAST(CAST(sum(r.{m}) AS BIGINT) AS DECIMAL(20,0)) AS {m}")
        else:
            cols.append(f"CAST(NULL AS DECIMAL(20,0)) AS {m}")
    cond = " AND ".join(f"r.{m} IS NOT NULL" for m in present)
    return f"""SELECT r._date, {', '.join(cols)},
       CAST((SELECT min(id_disease) FROM disease WHERE name = '{feed}') AS INTEGER) AS id_disease,
       CAST(i.id_country AS INTEGER) AS id_country
FROM ({parsed_feed_sql(feed)}) r JOIN codes c ON c.place = r.place JOIN country_ids i ON i.iso_code = c.iso_code
WHERE r._date IS NOT NULL AND {cond}
GROUP BY r._date, i.id_country"""


# Dimensions, place codes, then ``facts`` (unnumbered) and ``statement`` (numbered).
STATEMENT_CTES = f"""{DIMENSION_CTES},
{resolve_cte(FEED_PLACES_SQL)},
facts AS (
{_feed_facts('covid')}
UNION ALL
{_feed_facts('h1n1')}
UNION ALL
{_feed_facts('sars')}
UNION ALL
{_feed_facts('monkeypox')}
),
statement AS (
  SELECT CAST(row_number() OVER (ORDER BY id_disease, _date, id_country) AS BIGINT) AS id_statement,
         _date, confirmed, deaths, recovered, active, total_tests, id_disease, id_country
  FROM facts
)"""

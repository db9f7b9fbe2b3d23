"""Reference SQL (DuckDB) for the request-log jobs, over the landed input tables."""

from epiforge.plans.sql_fragments import DIMENSION_CTES, STATEMENT_CTES


def _missing(keys) -> str:
    listed = ", ".join(f"'{k}'" for k in keys)
    return f"list_filter([{listed}], lambda k: NOT list_contains(json_keys(jb), k))[1]"


VALIDATE_REQUEST_BODIES_SQL = f"""WITH r0 AS (
  SELECT seq, method, regexp_extract(path, '^/(api|swagger)/([^/?]*)', 2) AS resource,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body ELSE '[]' END AS jb
  FROM api_requests WHERE method IN ('POST', 'PUT')
),
r AS (SELECT seq, method, resource, CASE WHEN json_type(jb) = 'OBJECT' THEN jb ELSE '{{}}' END AS jb,
             json_type(jb) <> 'OBJECT' AS malformed FROM r0)
SELECT seq, resource, malformed,
  CASE WHEN malformed THEN NULL
       WHEN resource = 'statement' THEN {_missing(['_date', 'confirmed', 'deaths', 'recovered', 'active', 'id_disease', 'id_country'])}
       WHEN resource = 'country' THEN {_missing(['name', 'iso_code', 'population', 'id_continent'])}
       WHEN resource = 'disease' THEN {_missing(['name', 'is_pandemic'])}
       WHEN resource IN ('region', 'continent', 'climat_type') THEN {_missing(['name'])}
       WHEN resource = 'country_climat_type' AND method = 'POST' THEN {_missing(['id_climat_type', 'id_country'])}
       WHEN resource = 'country_climat_type' AND method = 'PUT' THEN {_missing(['new_id_climat_type', 'new_id_country'])}
  END AS missing_key
FROM r"""


def _param(name: str, default: int) -> str:
    text = f"regexp_extract(q, '(?:^|&){name}=([^&]*)', 1)"
    return (f"CASE WHEN regexp_matches(q, '(^|&){name}=') "
            f"THEN CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END "
            f"ELSE {default} END")


PAGE_STATEMENTS_SQL = f"""WITH {STATEMENT_CTES},
total AS (SELECT count(*) AS n FROM statement),
r AS (
  SELECT seq, CASE WHEN contains(path, '?') THEN regexp_extract(path, '\\?(.*)$', 1) ELSE '' END AS q
  FROM api_requests WHERE method = 'GET' AND regexp_full_match(path, '/(api|swagger)/statements(\\?.*)?')
),
p AS (SELECT seq, {_param('page', 1)} AS page, {_param('per_page', 100)} AS per_page FROM r),
k AS (
  SELECT seq, page, per_page,
         page IS NOT NULL AND per_page IS NOT NULL AND page >= 1 AND per_page >= 1 AS ok,
         (CAST(page AS BIGINT) - 1) * per_page + 1 AS first_pos,
         least(CAST(page AS BIGINT) * per_page, (SELECT n FROM total)) AS last_pos
  FROM p
)
SELECT seq, page, per_page, CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN ok THEN CAST(greatest(last_pos - first_pos + 1, 0) AS INTEGER) END AS n_rows,
       CASE WHEN ok AND last_pos >= first_pos THEN first_pos END AS first_id,
       CASE WHEN ok AND last_pos >= first_pos THEN last_pos END AS last_id
FROM k"""

GET_LINK_BY_KEY_SQL = f"""WITH {DIMENSION_CTES},
r AS (
  SELECT seq, regexp_extract(path, '^/(api|swagger)/country_climat_type/([^?]*)', 2) AS rest
  FROM api_requests WHERE method = 'GET' AND regexp_matches(path, '^/(api|swagger)/country_climat_type/')
),
ab AS (
  SELECT seq,
    CASE WHEN regexp_full_match(split_part(rest, '/', 1), '-?[0-9]+') THEN TRY_CAST(split_part(rest, '/', 1) AS INTEGER) END AS id_climat_type,
    CASE WHEN regexp_full_match(split_part(rest, '/', 2), '-?[0-9]+') THEN TRY_CAST(split_part(rest, '/', 2) AS INTEGER) END AS id_country
  FROM r WHERE regexp_full_match(rest, '[^/]+/[^/]+')
)
SELECT seq, id_climat_type, id_country,
       EXISTS (SELECT 1 FROM bridge b WHERE b.id_climat_type = ab.id_climat_type AND b.id_country = ab.id_country) AS found
FROM ab"""

GET_ROWS_BY_NAME_SQL = f"""WITH {DIMENSION_CTES},
r AS (
  SELECT seq, regexp_extract(path, '^/(api|swagger)/([^/?]+)/name/([^?]*)', 2) AS resource,
         regexp_extract(path, '^/(api|swagger)/([^/?]+)/name/([^?]*)', 3) AS name
  FROM api_requests
  WHERE method = 'GET' AND regexp_matches(path, '^/(api|swagger)/(country|disease|region|continent|climat_type)/name/')
),
ids AS (
  SELECT 'country' AS resource, name, min(id_country) AS id FROM country GROUP BY name
  UNION ALL SELECT 'disease', name, min(id_disease) FROM disease GROUP BY name
  UNION ALL SELECT 'region', name, min(id_region) FROM region GROUP BY name
  UNION ALL SELECT 'continent', name, min(id_continent) FROM continent GROUP BY name
  UNION ALL SELECT 'climat_type', name, min(id_climat_type) FROM climat_type GROUP BY name
)
SELECT r.seq, r.resource, r.name, CAST(ids.id AS INTEGER) AS id
FROM r LEFT JOIN ids ON ids.resource = r.resource AND ids.name = r.name"""

APPLY_STATEMENT_DELETES_SQL = f"""WITH {STATEMENT_CTES},
r AS (
  SELECT seq, regexp_extract(path, '^/(api|swagger)/statement/([^?]*)', 2) AS v
  FROM api_requests WHERE method = 'DELETE' AND regexp_matches(path, '^/(api|swagger)/statement/')
),
t AS (SELECT seq, CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS target FROM r)
SELECT seq,
  CASE WHEN target IS NULL OR target <= 0 THEN 'invalid'
       WHEN target NOT IN (SELECT id_statement FROM statement) THEN 'not_found'
       ELSE 'deleted' END AS outcome
FROM t"""

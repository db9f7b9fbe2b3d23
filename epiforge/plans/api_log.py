"""The warehouse API as set-based jobs over its request log.

The API changes one row per request; here every logged request of a kind is
answered or applied as one batch: reads become joins of the requests with
the tables, writes become validated change sets merged into a new version of
each table, with one outcome per request (``inserted``, ``updated``,
``deleted``, ``invalid``, ``not_found``, ``conflict`` or ``restricted``).
Unless stated otherwise, every check sees the tables as they were before the
batch, not the effect of other requests in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.functions import parse_iso_date, parse_money, to_json_record
from epiforge.operators.checks import is_json_object, last_keys_win, missing_required_key
from epiforge.operators.ids import assign_ids
from epiforge.plans.context import Inputs
from epiforge.plans.warehouse import STATEMENT_COLUMNS
from epiforge.session import bounded_broadcast, materialize, warehouse_root
from epiforge.sources.store import TableStore

# Primary key of each table served by the API.
PRIMARY_KEYS = {
    "statement": "id_statement",
    "country": "id_country",
    "disease": "id_disease",
    "region": "id_region",
    "continent": "id_continent",
    "climat_type": "id_climat_type",
}
NAMED_TABLES = ("country", "disease", "region", "continent", "climat_type")

# Keys a request body must carry, in checking order.
REQUIRED_KEYS = {
    "statement": ("_date", "confirmed", "deaths", "recovered", "active", "id_disease", "id_country"),
    "country": ("name", "iso_code", "population", "id_continent"),
    "disease": ("name", "is_pandemic"),
    "region": ("name",),
    "continent": ("name",),
    "climat_type": ("name",),
}
LINK_KEYS = {"POST": ("id_climat_type", "id_country"), "PUT": ("new_id_climat_type", "new_id_country")}

MEASURES = ("confirmed", "deaths", "recovered", "active", "total_tests")

# Columns of each dimension table other than its key, as stored.
DIMENSION_VALUES = {
    "country": ("name", "iso_code", "population", "pib", "latitude", "longitude", "id_continent", "id_region"),
    "disease": ("name", "is_pandemic"),
    "region": ("name",),
    "continent": ("name",),
    "climat_type": ("name", "description"),
}

_PATH = r"^/(api|swagger)/([^/?]+)(/([^?]*))?(\?(.*))?$"
_DECIMAL_INT = r"^[0-9]+$"
_INTEGER = r"^-?[0-9]+$"


# --------------------------------------------------------------------------- parsing


def parse_requests(log: DataFrame) -> DataFrame:
    """Split each logged path into resource, the rest of the path and the query string."""
    path = F.col("path")
    routed = path.rlike(_PATH)
    has_rest = path.rlike(r"^/(api|swagger)/[^/?]+/")
    return log.select(
        "seq", "requested_at", "method", "path", last_keys_win(F.col("body")).alias("body"),
        F.when(routed, F.regexp_extract(path, _PATH, 2)).alias("resource"),
        F.when(routed & has_rest, F.regexp_extract(path, _PATH, 4)).alias("rest"),
        F.when(routed & path.contains("?"), F.regexp_extract(path, _PATH, 6)).alias("query"),
    )


def decimal_int(c: Column, positive: bool = False) -> Column:
    """Text of a decimal integer -> bigint; NULL for anything else (or non-positive)."""
    v = F.when(c.rlike(_DECIMAL_INT), c.try_cast("bigint"))
    return F.when(v > 0, v) if positive else v


def body_value(name: str) -> Column:
    """Member ``name`` of the JSON body as text (NULL when absent or null)."""
    return F.get_json_object(F.col("body"), f"$.{name}")


def body_has(name: str) -> Column:
    return F.array_contains(F.json_object_keys(F.col("body")), F.lit(name))


def integer_value(name: str) -> Column:
    """Body member as an int when it is an integer; NULL otherwise."""
    v = body_value(name)
    return F.when(v.rlike(_INTEGER), v.try_cast("int"))


def _json_type(name: str) -> Column:
    """Type of a body member as JSON has it, such as BIGINT, BOOLEAN or STRING; NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("body")), f"$.{name}", "variant"))


def json_integer(name: str) -> Column:
    """Body member as an int when it is a JSON number without fraction; NULL for anything else, text included."""
    return F.when(_json_type(name) == "BIGINT", body_value(name).try_cast("int"))


def changed_tables(spark: SparkSession, job: str) -> TableStore:
    """Where a job writes the tables it changed: a folder of its own, so that no job undoes another's changes."""
    return TableStore(spark, f"{warehouse_root(spark)}/changes/{job}")


class _LazyTables(dict):
    """Warehouse tables built on first use, so a job builds only what it reads."""

    def __init__(self, inputs: Inputs):
        super().__init__()
        self.inputs = inputs

    def __missing__(self, name: str) -> DataFrame:
        if name == "statement":
            from epiforge.plans.warehouse import statements_frame

            table = statements_frame(self.inputs)
        else:
            table = self.inputs.dims[name]
        self[name] = table
        return table


class ApiContext:
    """Requests and the warehouse they run against (built lazily from one data folder)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.requests = parse_requests(self.inputs.table("api_requests"))
        self.tables = _LazyTables(self.inputs)

    def small(self, name: str) -> DataFrame:
        """A dimension table, broadcast behind its seed bound."""
        b = self.inputs.bounds
        bound = {
            "disease": b["disease_catalog"], "climat_type": b["climate_types"], "continent": 7,
            "region": b["country_attributes"], "country": b["country_payload"],
        }.get(name)
        return bounded_broadcast(self.tables[name], bound)

    def of(self, method: str, resources: Sequence[str], with_rest: bool | None) -> DataFrame:
        cond = (F.col("method") == method) & F.col("resource").isin(*resources)
        if with_rest is True:
            cond = cond & F.col("rest").isNotNull()
        elif with_rest is False:
            cond = cond & F.col("rest").isNull()
        return self.requests.filter(cond)


# --------------------------------------------------------------------------- reads


def get_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged get-by-id request; lookups by name are left to ``get_rows_by_name``."""
    ctx = ApiContext(spark, data_dir)
    by_name = F.col("rest").startswith("name/") & (F.col("resource") != "statement")
    reqs = ctx.of("GET", tuple(PRIMARY_KEYS), True).where(~by_name).select(
        "seq", "resource", decimal_int(F.col("rest")).alias("_id")
    )
    parts = []
    for resource, pk in PRIMARY_KEYS.items():
        table = ctx.tables[resource]
        mine = reqs.filter(F.col("resource") == resource)
        wanted = mine.select(F.col("_id").alias(pk)).filter(F.col(pk).isNotNull()).distinct()
        rows = table.join(wanted, pk, "left_semi").select(
            F.col(pk).cast("bigint").alias("_id"), to_json_record(*table.columns).alias("record")
        )
        parts.append(mine.join(rows, "_id", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("seq", "resource", F.col("record").isNotNull().alias("found"), "record")


def get_rows_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged get-by-name request: exact, case-sensitive, smallest id.

    The name is all that follows in the path, question marks included.
    """
    ctx = ApiContext(spark, data_dir)
    reqs = ctx.of("GET", NAMED_TABLES, True).filter(F.col("rest").startswith("name/")).select(
        "seq", "resource", F.regexp_extract("path", r"(?s)^/[^/]+/[^/]+/name/(.*)$", 1).alias("name")
    )
    parts = []
    for resource in NAMED_TABLES:
        pk = PRIMARY_KEYS[resource]
        ids = ctx.tables[resource].groupBy("name").agg(F.min(pk).cast("int").alias("id"))
        mine = reqs.filter(F.col("resource") == resource)
        parts.append(mine.join(bounded_broadcast(ids, None), "name", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("seq", "resource", "name", "id")


def _link_ids(ctx: ApiContext, method: str) -> DataFrame:
    """Bridge requests '/country_climat_type/A/B' (exactly two parts) with A and B parsed."""
    reqs = ctx.of(method, ("country_climat_type",), True).filter(F.col("rest").rlike("^[^/]+/[^/]+$"))
    parts = F.split("rest", "/")
    return reqs.select(
        "seq", "body",
        *(F.when(part.rlike(_INTEGER), part.try_cast("int")).alias(name)
          for part, name in ((parts[0], "id_climat_type"), (parts[1], "id_country"))),
    )


def get_link_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged bridge lookup by its two ids."""
    ctx = ApiContext(spark, data_dir)
    reqs = _link_ids(ctx, "GET")
    bridge = bounded_broadcast(ctx.tables["country_climat_type"].withColumn("_hit", F.lit(True)), None)
    out = reqs.join(bridge, ["id_climat_type", "id_country"], "left")
    return out.select("seq", "id_climat_type", "id_country", F.coalesce("_hit", F.lit(False)).alias("found"))


def _query_param(name: str, default: int) -> tuple[Column, Column]:
    """(value as int or NULL, is it a valid integer) of one query parameter."""
    q = F.coalesce(F.col("query"), F.lit(""))
    present = q.rlike(rf"(^|&){name}=")
    text = F.regexp_extract(q, rf"(?:^|&){name}=([^&]*)", 1)
    parsed = F.when(text.rlike(_INTEGER), text.try_cast("int"))
    value = F.when(present, parsed).otherwise(F.lit(default))
    return value, value.isNotNull()


def page_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged page request (facts ordered by ascending id).

    Fact ids are dense (1..N), so a page's rows are an id range: the answer
    needs only N, never a sort of the facts or an offset scan.
    """
    ctx = ApiContext(spark, data_dir)
    reqs = ctx.requests.filter(
        (F.col("method") == "GET") & (F.col("resource") == "statements") & F.col("rest").isNull()
    )
    page, page_ok = _query_param("page", 1)
    per_page, per_ok = _query_param("per_page", 100)
    n = ctx.tables["statement"].agg(F.count(F.lit(1)).cast("bigint")).scalar()
    ok = page_ok & per_ok & (page >= 1) & (per_page >= 1)
    first = (page.cast("bigint") - 1) * per_page + 1
    last = F.least(page.cast("bigint") * per_page, n)
    rows = F.greatest(last - first + 1, F.lit(0))
    return reqs.select(
        "seq",
        page.alias("page"),
        per_page.alias("per_page"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        F.when(ok, rows).cast("int").alias("n_rows"),
        F.when(ok & (rows > 0), first).cast("bigint").alias("first_id"),
        F.when(ok & (rows > 0), last).cast("bigint").alias("last_id"),
    )


# --------------------------------------------------------------------------- validation


def _required_missing(resource: Column, method: Column) -> Column:
    expr = None
    for name, keys in REQUIRED_KEYS.items():
        cond = resource == name
        val = missing_required_key(F.col("body"), keys)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    for m, keys in LINK_KEYS.items():
        cond = (resource == "country_climat_type") & (method == m)
        expr = expr.when(cond, missing_required_key(F.col("body"), keys))
    return expr


def validate_bodies(reqs: DataFrame) -> DataFrame:
    """Add ``malformed`` and ``missing_key`` to POST/PUT requests."""
    malformed = ~is_json_object(F.col("body"))
    return reqs.withColumn("malformed", malformed).withColumn(
        "missing_key", F.when(~malformed, _required_missing(F.col("resource"), F.col("method")))
    )


def validate_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged insert or update, the first required key missing from its body."""
    ctx = ApiContext(spark, data_dir)
    reqs = ctx.requests.filter(F.col("method").isin("POST", "PUT")).withColumn(
        "resource", F.coalesce("resource", F.regexp_extract("path", r"^/(api|swagger)/([^/?]*)", 2))
    )
    return validate_bodies(reqs).select("seq", "resource", "malformed", "missing_key")


def _violations(df: DataFrame, table: str, rule: str, flags: dict[str, Column]) -> DataFrame:
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(col)) for col, cond in flags.items()]))
    return df.select("seq", F.explode(arr).alias("column_name")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "column_name", "seq"
    )


def _fk_flags(df: DataFrame, ctx: ApiContext, refs: dict[str, str]) -> DataFrame:
    """Join each reference column to its parent ids; adds ``_fk_<col>`` = violation flag."""
    out = df
    for col, parent in refs.items():
        ids = ctx.small(parent).select(
            F.col(PRIMARY_KEYS[parent]).cast("bigint").alias(f"_k_{col}"), F.lit(True).alias(f"_p_{col}")
        )
        v = body_value(col)
        out = out.withColumn(f"_k_{col}", F.when(v.rlike(_INTEGER), v.try_cast("bigint"))).join(
            ids, f"_k_{col}", "left"
        ).withColumn(f"_fk_{col}", v.isNotNull() & F.col(f"_p_{col}").isNull())
    return out


def _is_bounded_integer(v: Column) -> Column:
    return v.rlike(_INTEGER) & (F.abs(v.try_cast("decimal(38,0)")) < F.lit(str(10**20)).cast("decimal(38,0)"))


def request_row_violations(ctx: ApiContext) -> DataFrame:
    """Not-null, foreign-key and bounds violations of statement and country request bodies."""
    cand = ctx.requests.filter(
        F.col("method").isin("POST", "PUT")
        & F.col("resource").isin("statement", "country")
        & is_json_object(F.col("body"))
    ).select("seq", "resource", "body")

    stmt = cand.filter(F.col("resource") == "statement")
    stmt = _fk_flags(stmt, ctx, {"id_disease": "disease", "id_country": "country"})
    s_null = _violations(stmt, "statement", "not_null",
                         {c: body_value(c).isNull() for c in ("_date", "confirmed", "deaths", "id_disease")})
    s_fk = _violations(stmt, "statement", "foreign_key",
                       {c: F.col(f"_fk_{c}") for c in ("id_disease", "id_country")})
    s_bounds_flags = {"_date": body_value("_date").isNotNull() & parse_iso_date(body_value("_date")).isNull()}
    for m in MEASURES:
        v = body_value(m)
        s_bounds_flags[m] = v.isNotNull() & ~F.coalesce(_is_bounded_integer(v), F.lit(False))
    s_bounds = _violations(stmt, "statement", "bounds", s_bounds_flags)

    country = cand.filter(F.col("resource") == "country")
    country = _fk_flags(country, ctx, {"id_continent": "continent", "id_region": "region"})
    c_null = _violations(country, "country", "not_null",
                         {c: body_value(c).isNull() for c in ("name", "iso_code", "population", "id_continent")})
    c_fk = _violations(country, "country", "foreign_key",
                       {c: F.col(f"_fk_{c}") for c in ("id_continent", "id_region")})
    pib = parse_money(body_value("pib"), strict=False)
    c_bounds = _violations(country, "country", "bounds", {
        "name": F.length(body_value("name")) > 50,
        "iso_code": F.length(body_value("iso_code")) > 5,
        "pib": body_value("pib").isNotNull() & ~F.coalesce(F.abs(pib) < F.lit(1e16), F.lit(False)),
    })
    out = s_null
    for part in (s_fk, s_bounds, c_null, c_fk, c_bounds):
        out = out.unionByName(part)
    return out


def check_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate statement and country rows from logged request bodies."""
    return request_row_violations(ApiContext(spark, data_dir))


# --------------------------------------------------------------------------- writes: facts


def _invalid_body(ctx: ApiContext, reqs: DataFrame) -> DataFrame:
    """Add ``_bad``: malformed body, a missing key or any row violation."""
    checked = validate_bodies(reqs)
    violated = request_row_violations(ctx).select("seq").distinct().withColumn("_violated", F.lit(True))
    return checked.join(violated, "seq", "left").withColumn(
        "_bad", F.col("malformed") | F.col("missing_key").isNotNull() | F.col("_violated").isNotNull()
    )


def _statement_values(keep_from_base: bool = False) -> list[Column]:
    """Fact columns (without the id) taken from the body."""
    cols = [parse_iso_date(body_value("_date")).alias("_date")]
    cols += [body_value(m).try_cast("decimal(20,0)").alias(m) for m in MEASURES]
    cols += [integer_value("id_disease").alias("id_disease"), integer_value("id_country").alias("id_country")]
    return cols


def _base_ids(table: DataFrame, pk: str) -> DataFrame:
    return table.select(F.col(pk).cast("bigint").alias("_target"), F.lit(True).alias("_exists"))


def apply_statement_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged fact inserts as one batch; valid ones get the next free ids in seq order."""
    ctx = ApiContext(spark, data_dir)
    base = ctx.tables["statement"]
    reqs = _invalid_body(ctx, ctx.of("POST", ("statement",), False))
    valid = reqs.filter(~F.col("_bad")).select("seq", *_statement_values())
    start = base.agg(F.coalesce(F.max("id_statement"), F.lit(0)) + 1).scalar()
    numbered = materialize(assign_ids(valid, ["seq"], "id_statement", start=start))
    outcome = reqs.select("seq").join(numbered.select("seq", "id_statement"), "seq", "left").select(
        "seq",
        F.when(F.col("id_statement").isNotNull(), F.lit("inserted")).otherwise(F.lit("invalid")).alias("outcome"),
        "id_statement",
    )
    changed_tables(spark, "apply_statement_inserts").write("statement", base.unionByName(numbered.select(*STATEMENT_COLUMNS)))
    return outcome


def _statement_updates(ctx: ApiContext) -> DataFrame:
    """PUT /statement/V requests with ``_target`` (V), ``_bad`` and ``_exists``."""
    reqs = ctx.of("PUT", ("statement",), True).withColumn("_target", decimal_int(F.col("rest"), positive=True))
    reqs = _invalid_body(ctx, reqs)
    base_ids = _base_ids(ctx.tables["statement"], "id_statement")
    return reqs.join(base_ids, "_target", "left").withColumn(
        "_bad", F.col("_bad") | F.col("_target").isNull()
    )


def _last_change(changes: DataFrame, key: str) -> DataFrame:
    """The change of highest seq per target key."""
    packed = F.struct(*[F.col(c) for c in changes.columns if c != key])
    last = changes.groupBy(key).agg(F.max_by(packed, F.col("seq")).alias("_c"))
    return last.select(key, "_c.*")


def apply_statement_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged fact updates as one batch, replacing every non-key column."""
    ctx = ApiContext(spark, data_dir)
    reqs = materialize(_statement_updates(ctx).select("seq", "_target", "_bad", "_exists", "body"))
    outcome = reqs.select(
        "seq",
        F.when(F.col("_bad"), "invalid").when(F.col("_exists").isNull(), "not_found")
        .otherwise("updated").alias("outcome"),
    )
    changes = reqs.filter(~F.col("_bad") & F.col("_exists").isNotNull()).select(
        F.col("_target").alias("id_statement"), "seq", *_statement_values()
    )
    new = _last_change(changes, "id_statement").drop("seq")
    base = ctx.tables["statement"]
    merged = base.join(new, "id_statement", "left_anti").unionByName(
        new.select(*STATEMENT_COLUMNS)
    )
    changed_tables(spark, "apply_statement_updates").write("statement", merged)
    return outcome


def apply_statement_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged fact deletions as one batch."""
    ctx = ApiContext(spark, data_dir)
    reqs = ctx.of("DELETE", ("statement",), True).withColumn(
        "_target", decimal_int(F.col("rest"), positive=True)
    ).join(_base_ids(ctx.tables["statement"], "id_statement"), "_target", "left")
    reqs = materialize(reqs.select("seq", "_target", "_exists"))
    outcome = reqs.select(
        "seq",
        F.when(F.col("_target").isNull(), "invalid").when(F.col("_exists").isNull(), "not_found")
        .otherwise("deleted").alias("outcome"),
    )
    gone = reqs.filter(F.col("_exists").isNotNull()).select(F.col("_target").alias("id_statement")).distinct()
    changed_tables(spark, "apply_statement_deletes").write("statement", ctx.tables["statement"].join(gone, "id_statement", "left_anti"))
    return outcome


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged fact writes keyed by id.

    An existing id takes the body's measures and disease but keeps its date
    and country; an unknown id becomes a new row. Applying the same changes
    twice gives the same table.
    """
    ctx = ApiContext(spark, data_dir)
    reqs = ctx.of("PUT", ("statement",), True).withColumn("_target", decimal_int(F.col("rest"), positive=True))
    reqs = _invalid_body(ctx, reqs).withColumn("_bad", F.col("_bad") | F.col("_target").isNull())
    reqs = reqs.join(_base_ids(ctx.tables["statement"], "id_statement"), "_target", "left")
    reqs = materialize(reqs.select("seq", "_target", "_bad", "_exists", "body"))
    outcome = reqs.select(
        "seq",
        F.when(F.col("_bad"), "invalid").when(F.col("_exists").isNotNull(), "updated")
        .otherwise("inserted").alias("outcome"),
    )
    changes = reqs.filter(~F.col("_bad")).select(F.col("_target").alias("id_statement"), "seq", *_statement_values())
    last = _last_change(changes, "id_statement").drop("seq")
    base = ctx.tables["statement"]
    kept = base.select("id_statement", "_date", "id_country")
    updated = last.drop("_date", "id_country").join(kept, "id_statement", "inner")
    inserted = last.join(kept, "id_statement", "left_anti")
    untouched = base.join(last, "id_statement", "left_anti")
    merged = untouched.unionByName(updated.select(*STATEMENT_COLUMNS)).unionByName(inserted.select(*STATEMENT_COLUMNS))
    changed_tables(spark, "upsert_statements").write("statement", merged)
    return outcome


# --------------------------------------------------------------------------- writes: dimensions


def _dimension_values(resource: str) -> list[Column]:
    """Dimension columns (without the key) taken from the body; pib parsed from money text."""
    if resource == "country":
        return [
            body_value("name").alias("name"),
            body_value("iso_code").alias("iso_code"),
            body_value("population").try_cast("bigint").alias("population"),
            parse_money(body_value("pib"), strict=False).try_cast("decimal(18,2)").alias("pib"),
            body_value("latitude").try_cast("double").alias("latitude"),
            body_value("longitude").try_cast("double").alias("longitude"),
            integer_value("id_continent").alias("id_continent"),
            integer_value("id_region").alias("id_region"),
        ]
    if resource == "disease":
        return [body_value("name").alias("name"), body_value("is_pandemic").try_cast("boolean").alias("is_pandemic")]
    if resource == "climat_type":
        return [body_value("name").alias("name"), body_value("description").alias("description")]
    return [body_value("name").alias("name")]


def _next_ids(table: DataFrame, pk: str) -> Column:
    return table.agg(F.coalesce(F.max(pk), F.lit(0)) + 1).scalar()


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged inserts of countries, diseases and regions with generated ids (names may repeat)."""
    ctx = ApiContext(spark, data_dir)
    store = changed_tables(spark, "insert_dimension_rows")
    reqs = _invalid_body(ctx, ctx.of("POST", ("country", "disease", "region"), False))
    name = body_value("name")
    extra_bad = (
        F.when(F.col("resource") == "disease",
               name.isNull() | ~F.coalesce(_json_type("is_pandemic") == "BOOLEAN", F.lit(False)))
        .when(F.col("resource") == "region", name.isNull() | (F.length(name) > 50))
        .otherwise(F.lit(False))
    )
    reqs = materialize(reqs.withColumn(
        "_bad", F.col("malformed") | F.col("missing_key").isNotNull()
        | ((F.col("resource") == "country") & F.col("_violated").isNotNull()) | extra_bad
    ).select("seq", "resource", "_bad", "body"))
    outcomes = []
    for resource in ("country", "disease", "region"):
        pk = PRIMARY_KEYS[resource]
        base = ctx.tables[resource]
        valid = reqs.filter((F.col("resource") == resource) & ~F.col("_bad")).select(
            "seq", *_dimension_values(resource)
        )
        numbered = materialize(assign_ids(valid, ["seq"], pk, start=_next_ids(base, pk), id_type="int"))
        store.write(resource, base.unionByName(numbered.select(*base.columns)))
        outcomes.append(
            reqs.filter(F.col("resource") == resource).join(numbered.select("seq", F.col(pk).alias("new_id")), "seq", "left")
        )
    return _union_all(outcomes).select(
        "seq", "resource",
        F.when(F.col("new_id").isNotNull(), "inserted").otherwise("invalid").alias("outcome"),
        F.col("new_id").cast("int"),
    )


def insert_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged inserts of continents and climate types, rejecting names that exist."""
    ctx = ApiContext(spark, data_dir)
    store = changed_tables(spark, "insert_unique_names")
    limits = {"continent": 50, "climat_type": 255}
    reqs = ctx.of("POST", tuple(limits), False)
    name = body_value("name")
    limit = F.when(F.col("resource") == "continent", 50).otherwise(255)
    reqs = reqs.withColumn(
        "_bad", ~is_json_object(F.col("body")) | name.isNull() | (F.length(name) > limit)
    ).withColumn("_name", name)
    outcomes = []
    for resource in limits:
        pk = PRIMARY_KEYS[resource]
        base = ctx.tables[resource]
        mine = reqs.filter(F.col("resource") == resource)
        taken = base.select(F.col("name").alias("_name")).distinct().withColumn("_taken", F.lit(True))
        mine = mine.join(taken, "_name", "left")
        fresh = mine.filter(~F.col("_bad") & F.col("_taken").isNull())
        first = fresh.groupBy("_name").agg(F.min("seq").alias("seq"))
        winners = fresh.join(first, ["_name", "seq"], "left_semi").select("seq", *_dimension_values(resource))
        numbered = materialize(assign_ids(winners, ["seq"], pk, start=_next_ids(base, pk), id_type="int"))
        store.write(resource, base.unionByName(numbered.select(*base.columns)))
        outcomes.append(
            mine.join(numbered.select("seq", F.col(pk).alias("new_id")), "seq", "left").select(
                "seq", "resource",
                F.when(F.col("_bad"), "invalid").when(F.col("new_id").isNotNull(), "inserted")
                .otherwise("conflict").alias("outcome"),
                F.col("new_id").cast("int"),
            )
        )
    return _union_all(outcomes)


def update_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged updates of the five dimensions, replacing all non-key columns."""
    ctx = ApiContext(spark, data_dir)
    store = changed_tables(spark, "update_dimension_rows")
    reqs = ctx.of("PUT", NAMED_TABLES, True).withColumn("_target", decimal_int(F.col("rest"), positive=True))
    reqs = _invalid_body(ctx, reqs)
    reqs = reqs.withColumn(
        "_bad", F.col("_target").isNull() | F.col("malformed") | F.col("missing_key").isNotNull()
        | ((F.col("resource") == "country") & F.col("_violated").isNotNull())
    ).select("seq", "resource", "_target", "_bad", "body")
    reqs = materialize(reqs)  # checked once, not once for each table
    outcomes = []
    for resource in NAMED_TABLES:
        pk = PRIMARY_KEYS[resource]
        base = ctx.tables[resource]
        mine = reqs.filter(F.col("resource") == resource).join(_base_ids(base, pk), "_target", "left")
        if resource in ("continent", "climat_type"):
            names = base.select(F.col(pk).cast("bigint").alias("_owner"), F.col("name").alias("_name"))
            clash = mine.withColumn("_name", body_value("name")).join(names, "_name", "inner").filter(
                F.col("_owner") != F.col("_target")
            ).select("seq").distinct().withColumn("_clash", F.lit(True))
            mine = mine.join(clash, "seq", "left")
        else:
            mine = mine.withColumn("_clash", F.lit(None).cast("boolean"))
        mine = materialize(mine.withColumn(
            "outcome",
            F.when(F.col("_bad"), "invalid").when(F.col("_exists").isNull(), "not_found")
            .when(F.col("_clash").isNotNull(), "conflict").otherwise("updated"),
        ))
        changes = mine.filter(F.col("outcome") == "updated").select(
            F.col("_target").cast("int").alias(pk), "seq", *_dimension_values(resource)
        )
        new = _last_change(changes, pk).drop("seq")
        store.write(resource, base.join(new, pk, "left_anti").unionByName(new.select(*base.columns)))
        outcomes.append(mine.select("seq", "resource", "outcome"))
    return _union_all(outcomes)


# Legacy feed map: disease name -> id, for feeds loaded by the legacy path.
LEGACY_DISEASES = (("covid_summary", 1), ("h1n1", 2), ("sars", 3), ("monkeypox", 4))


def insert_missing_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the diseases the legacy feed map needs but the disease table lacks (pandemic by default)."""
    inputs = Inputs(spark, data_dir)
    base = inputs.dims["disease"]
    needed = spark.createDataFrame(list(LEGACY_DISEASES), "name string, id_disease int")
    missing = needed.join(base.select("id_disease"), "id_disease", "left_anti").select(
        "id_disease", "name", F.lit(True).alias("is_pandemic")
    )
    return base.unionByName(missing)


# --------------------------------------------------------------------------- writes: bridge


def _parent_exists(df: DataFrame, ctx: ApiContext, col: str, parent: str, flag: str) -> DataFrame:
    ids = ctx.small(parent).select(F.col(PRIMARY_KEYS[parent]).alias(col)).withColumn(flag, F.lit(True))
    return df.join(ids, col, "left")


def insert_country_climat_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged bridge inserts: both parents must exist and the pair must be new."""
    ctx = ApiContext(spark, data_dir)
    reqs = ctx.of("POST", ("country_climat_type",), False).select(
        "seq", "body",
        json_integer("id_climat_type").alias("id_climat_type"),
        json_integer("id_country").alias("id_country"),
    )
    reqs = _parent_exists(reqs, ctx, "id_climat_type", "climat_type", "_p1")
    reqs = _parent_exists(reqs, ctx, "id_country", "country", "_p2")
    bridge = ctx.tables["country_climat_type"]
    reqs = reqs.join(bridge.withColumn("_in_base", F.lit(True)), ["id_climat_type", "id_country"], "left")
    bad = (~is_json_object(F.col("body")) | F.col("id_climat_type").isNull() | F.col("id_country").isNull()
           | F.col("_p1").isNull() | F.col("_p2").isNull())
    reqs = reqs.withColumn("_bad", bad)
    fresh = reqs.filter(~F.col("_bad") & F.col("_in_base").isNull())
    first = fresh.groupBy("id_climat_type", "id_country").agg(F.min("seq").alias("_first"))
    reqs = materialize(reqs.join(first, ["id_climat_type", "id_country"], "left").withColumn(
        "outcome",
        F.when(F.col("_bad"), "invalid").when(F.col("seq") == F.col("_first"), "inserted").otherwise("conflict"),
    ))
    added = reqs.filter(F.col("outcome") == "inserted").select("id_climat_type", "id_country")
    changed_tables(spark, "insert_country_climat_links").write("country_climat_type", bridge.unionByName(added))
    return reqs.select("seq", "outcome", "id_climat_type", "id_country")


def rekey_country_climat_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged moves of bridge rows to a new (climate, country) pair."""
    ctx = ApiContext(spark, data_dir)
    bridge = ctx.tables["country_climat_type"]
    reqs = _link_ids(ctx, "PUT").select(
        "seq", "body", "id_climat_type", "id_country",
        json_integer("new_id_climat_type").alias("new_id_climat_type"),
        json_integer("new_id_country").alias("new_id_country"),
    )
    ct = ctx.small("climat_type").select(F.col("id_climat_type").alias("new_id_climat_type"), F.lit(True).alias("_p1"))
    co = ctx.small("country").select(F.col("id_country").alias("new_id_country"), F.lit(True).alias("_p2"))
    reqs = reqs.join(ct, "new_id_climat_type", "left").join(co, "new_id_country", "left")
    reqs = reqs.join(bridge.withColumn("_old_found", F.lit(True)), ["id_climat_type", "id_country"], "left")
    new_in_base = bridge.select(
        F.col("id_climat_type").alias("new_id_climat_type"), F.col("id_country").alias("new_id_country")
    ).withColumn("_new_in_base", F.lit(True))
    reqs = reqs.join(new_in_base, ["new_id_climat_type", "new_id_country"], "left")
    bad = (F.col("id_climat_type").isNull() | F.col("id_country").isNull() | ~is_json_object(F.col("body"))
           | ~body_has("new_id_climat_type") | ~body_has("new_id_country")
           | F.col("_p1").isNull() | F.col("_p2").isNull())
    reqs = reqs.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    fresh = reqs.filter(~F.col("_bad") & F.col("_old_found").isNotNull() & F.col("_new_in_base").isNull())
    first = fresh.groupBy("new_id_climat_type", "new_id_country").agg(F.min("seq").alias("_first"))
    reqs = materialize(reqs.join(first, ["new_id_climat_type", "new_id_country"], "left").withColumn(
        "outcome",
        F.when(F.col("_bad"), "invalid").when(F.col("_old_found").isNull(), "not_found")
        .when(F.col("seq") == F.col("_first"), "updated").otherwise("conflict"),
    ))
    moved = reqs.filter(F.col("outcome") == "updated")
    removed = moved.select("id_climat_type", "id_country").distinct()
    added = moved.select(
        F.col("new_id_climat_type").alias("id_climat_type"), F.col("new_id_country").alias("id_country")
    )
    new_bridge = bridge.join(removed, ["id_climat_type", "id_country"], "left_anti").unionByName(added).distinct()
    changed_tables(spark, "rekey_country_climat_links").write("country_climat_type", new_bridge)
    return reqs.select("seq", "outcome")


def delete_country_climat_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged deletions of bridge pairs."""
    ctx = ApiContext(spark, data_dir)
    bridge = ctx.tables["country_climat_type"]
    reqs = _link_ids(ctx, "DELETE").join(
        bridge.withColumn("_found", F.lit(True)), ["id_climat_type", "id_country"], "left"
    )
    reqs = materialize(reqs.withColumn(
        "outcome",
        F.when(F.col("id_climat_type").isNull() | F.col("id_country").isNull(), "invalid")
        .when(F.col("_found").isNull(), "not_found").otherwise("deleted"),
    ))
    gone = reqs.filter(F.col("outcome") == "deleted").select("id_climat_type", "id_country").distinct()
    changed_tables(spark, "delete_country_climat_links").write("country_climat_type", bridge.join(gone, ["id_climat_type", "id_country"], "left_anti"))
    return reqs.select("seq", "outcome")


# Parent table -> (child table, referring column) pairs that block a delete.
CHILDREN = {
    "country": (("country_climat_type", "id_country"), ("statement", "id_country")),
    "disease": (("statement", "id_disease"),),
    "region": (("country", "id_region"),),
    "continent": (("country", "id_continent"),),
    "climat_type": (("country_climat_type", "id_climat_type"),),
}


def delete_with_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply logged deletions of dimension rows, refused while child rows refer to them."""
    ctx = ApiContext(spark, data_dir)
    store = changed_tables(spark, "delete_with_restrict")
    reqs = ctx.of("DELETE", NAMED_TABLES, True).withColumn("_target", decimal_int(F.col("rest"), positive=True))
    outcomes = []
    for resource in NAMED_TABLES:
        pk = PRIMARY_KEYS[resource]
        base = ctx.tables[resource]
        mine = reqs.filter(F.col("resource") == resource).join(_base_ids(base, pk), "_target", "left")
        referred = _union_all([
            ctx.tables[child].select(F.col(col).cast("bigint").alias("_target")).distinct()
            for child, col in CHILDREN[resource]
        ]).distinct().withColumn("_child", F.lit(True))
        mine = materialize(mine.join(referred, "_target", "left").withColumn(
            "outcome",
            F.when(F.col("_target").isNull(), "invalid").when(F.col("_exists").isNull(), "not_found")
            .when(F.col("_child").isNotNull(), "restricted").otherwise("deleted"),
        ).select("seq", "resource", "_target", "outcome"))
        gone = mine.filter(F.col("outcome") == "deleted").select(F.col("_target").cast("int").alias(pk)).distinct()
        store.write(resource, base.join(gone, pk, "left_anti"))
        outcomes.append(mine.select("seq", "resource", "outcome"))
    return _union_all(outcomes)

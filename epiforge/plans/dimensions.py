"""Dimension builders: disease, climat_type, continent, region, GDP, country, bridge.

Each builder is a pure ``DataFrame -> DataFrame`` function over the landed
seed inputs (one row per JSON key or array element, see ``sources``); the
``*_job`` functions read a data folder and return the built table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiforge.functions import (
    billions_to_dollars,
    first_element,
    normalize_name,
    pair_element,
    strip_unicode,
    title_case,
)
from epiforge.operators.ids import assign_ids
from epiforge.schemas import WAREHOUSE_SCHEMAS
from epiforge.session import bounded_broadcast, warehouse_root
from epiforge.sources.files import count_rows, inline_table, read_input
from epiforge.sources.store import TableStore

# The seven continents with their ids, in the order the warehouse numbers them.
CONTINENTS = (
    "africa",
    "antarctica",
    "asia",
    "europe",
    "north america",
    "oceania",
    "south america",
)

# Schemas of the JSON seed documents, for reading them with an explicit schema.
DISEASE_DOC_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("is_pandemic", T.BooleanType())]
)
ATTRIBUTE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("code_region", T.StringType()),
        T.StructField("climat", T.ArrayType(T.StringType())),
    ]
)
CLIMATE_DOC_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("description", T.StringType())]
)
COUNTRY_DOC_SCHEMA = T.StructType(
    [
        T.StructField(
            "name",
            T.StructType(
                [T.StructField("common", T.StringType()), T.StructField("official", T.StringType())]
            ),
        ),
        T.StructField("cca3", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("continents", T.ArrayType(T.StringType())),
        T.StructField("latlng", T.ArrayType(T.DoubleType())),
    ]
)
GDP_DOC_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("gdp_nominal", T.DoubleType())]
)


# --------------------------------------------------------------------------- builders


def build_disease(catalog: DataFrame) -> DataFrame:
    """Keyed disease document -> (id_disease, lower-cased key, is_pandemic)."""
    return catalog.select(
        F.col("id").cast("int").alias("id_disease"),
        F.lower(F.col("name")).alias("name"),
        F.col("is_pandemic").cast("boolean").alias("is_pandemic"),
    )


def build_climat_type(climates: DataFrame) -> DataFrame:
    """Climate list -> (position + 1, name as given, description as given)."""
    return climates.select(
        (F.col("pos") + 1).cast("int").alias("id_climat_type"),
        F.col("name"),
        F.col("description"),
    )


def build_continent(spark: SparkSession) -> DataFrame:
    """The seven continents, lower-case, ids in list order."""
    rows = [(i + 1, name) for i, name in enumerate(CONTINENTS)]
    return inline_table(spark, rows, "id_continent int, name string")


def build_region(attributes: DataFrame, bound: int | None = None) -> DataFrame:
    """Distinct normalised health-region names, numbered in binary name order.

    Case and surrounding white space never create a second region; keys
    that match no country still contribute their region.
    """
    names = (
        attributes.select(normalize_name("region").alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    return assign_ids(names, ["name"], "id_region", id_type="int", bound=bound).select("id_region", "name")


def build_gdp(gdp: DataFrame) -> DataFrame:
    """GDP lookup: dollars per code, the last payload entry per code winning.

    Codes are used exactly as given (no trimming or case folding); entries
    with no code or a NULL GDP are skipped, zero is kept.
    """
    kept = gdp.filter(
        F.col("country").isNotNull() & (F.col("country") != "") & F.col("gdp_nominal").isNotNull()
    )
    last = kept.groupBy("country").agg(F.max_by("gdp_nominal", "pos").alias("gdp_nominal"))
    return last.select(
        F.col("country").alias("iso_code"), billions_to_dollars("gdp_nominal").alias("pib")
    )


def _nonzero(c: str):
    return F.col(c).isNotNull() & (F.col(c) != 0)


def flatten_countries(payload: DataFrame) -> DataFrame:
    """Country payload records flattened to plain columns (no filtering)."""
    return payload.select(
        "pos",
        normalize_name(F.col("name.common")).alias("name"),
        strip_unicode("cca3").alias("iso_code"),
        F.col("population").cast("bigint").alias("population"),
        normalize_name(first_element("continents")).alias("continent"),
        pair_element("latlng", 1).cast("double").alias("latitude"),
        pair_element("latlng", 2).cast("double").alias("longitude"),
    )


def build_country(
    payload: DataFrame,
    gdp: DataFrame,
    attributes: DataFrame,
    region_match: str = "title",
    zero_is_missing: bool = True,
    bounds: dict[str, int] | None = None,
) -> DataFrame:
    """Country dimension: payload + GDP + region + continent, survivors numbered by position.

    The region is found through the attribute entry keyed by the title-cased
    name (``region_match="lower"`` compares lower-cased keys instead). A
    record is dropped when it lacks a name or code, population, coordinates,
    GDP, region or a known first continent; with ``zero_is_missing`` a zero
    population, coordinate or GDP counts as missing. A bad record is dropped
    alone; the load never aborts because of one record.
    """
    spark = payload.sparkSession
    bounds = bounds or {}
    flat = flatten_countries(payload)
    gdp_lookup = bounded_broadcast(build_gdp(gdp), bounds.get("gdp_payload"))
    regions = build_region(attributes, bounds.get("country_attributes"))
    key_expr = title_case("name") if region_match == "title" else F.col("name")
    attr_key = F.col("name") if region_match == "title" else F.lower(F.col("name"))
    region_of_key = bounded_broadcast(
        attributes.select(
            attr_key.alias("_key"), normalize_name("region").alias("_region")
        ).join(regions.withColumnRenamed("name", "_region"), "_region", "inner")
        .groupBy("_key").agg(F.max("id_region").alias("id_region")),
        bounds.get("country_attributes"),
    )
    continents = F.broadcast(build_continent(spark).withColumnRenamed("name", "continent"))

    joined = (
        flat.join(gdp_lookup, "iso_code", "left")
        .withColumn("_key", key_expr)
        .join(region_of_key, "_key", "left")
        .join(continents, "continent", "left")
    )
    present = (
        F.col("name").isNotNull() & (F.col("name") != "")
        & F.col("iso_code").isNotNull() & (F.col("iso_code") != "")
        & F.col("id_region").isNotNull()
        & F.col("id_continent").isNotNull()
    )
    for c in ("population", "latitude", "longitude", "pib"):
        present = present & (_nonzero(c) if zero_is_missing else F.col(c).isNotNull())
    survivors = joined.filter(present)
    numbered = assign_ids(survivors, ["pos"], "id_country", id_type="int",
                          bound=bounds.get("country_payload"))
    return numbered.select(
        "id_country",
        "name",
        "iso_code",
        "population",
        F.col("pib").cast("decimal(18,2)").alias("pib"),
        "latitude",
        "longitude",
        F.col("id_continent").cast("int").alias("id_continent"),
        F.col("id_region").cast("int").alias("id_region"),
    )


def build_country_climat_type(
    attributes: DataFrame, climat_type: DataFrame, country: DataFrame,
    bounds: dict[str, int] | None = None,
) -> DataFrame:
    """Country-to-climate bridge from each attribute entry's climate list.

    Country: the dimension row whose name equals the key lower-cased;
    climate: the climate whose lower-cased name equals the element
    lower-cased (the highest id on ties). Unknown names are skipped and a
    pair listed twice gives one row.
    """
    bounds = bounds or {}
    countries = bounded_broadcast(
        country.groupBy("name").agg(F.max("id_country").alias("id_country"))
        .withColumnRenamed("name", "_country"),
        bounds.get("country_payload"),
    )
    climates = bounded_broadcast(
        climat_type.groupBy(F.lower("name").alias("_climate"))
        .agg(F.max("id_climat_type").alias("id_climat_type")),
        bounds.get("climate_types"),
    )
    pairs = attributes.select(
        F.lower("name").alias("_country"), F.explode("climat").alias("_element")
    ).withColumn("_climate", F.lower("_element"))
    return (
        pairs.join(countries, "_country", "inner")
        .join(climates, "_climate", "inner")
        .select(F.col("id_climat_type").cast("int"), F.col("id_country").cast("int"))
        .distinct()
    )


def region_key_mismatches(attributes: DataFrame, payload: DataFrame) -> DataFrame:
    """Attribute keys that no title-cased payload name can reach.

    Reports keys whose lower case equals a payload name although the title
    case of that name differs from the key (for example keys with lower-case
    words such as "and"); those countries are left without a region.
    """
    names = (
        payload.select(normalize_name(F.col("name.common")).alias("country"))
        .filter(F.col("country").isNotNull() & (F.col("country") != ""))
        .distinct()
        .withColumn("title_cased", title_case("country"))
    )
    keys = attributes.select(F.col("name").alias("key"))
    unreached = keys.join(names, keys["key"] == names["title_cased"], "left_anti")
    return unreached.join(names, F.lower(unreached["key"]) == names["country"], "inner").select(
        "key", "country", "title_cased"
    )


def unmatched_dimension_keys(payload: DataFrame, attributes: DataFrame, climates: DataFrame,
                             climate_bound: int | None = None) -> DataFrame:
    """Continent and climate names in the inputs that match no dimension row.

    ``records`` counts payload records (continents) or attribute rows
    (climates) carrying the value, each record once.
    """
    spark = payload.sparkSession
    continents = F.broadcast(build_continent(spark).select(F.col("name").alias("value")))
    firsts = payload.filter(F.size("continents") > 0).select(
        "pos", normalize_name(first_element("continents")).alias("value")
    ).filter(F.col("value").isNotNull())
    bad_continents = (
        firsts.join(continents, "value", "left_anti")
        .groupBy("value").agg(F.countDistinct("pos").alias("records"))
        .withColumn("kind", F.lit("continent"))
    )
    known_climates = bounded_broadcast(
        climates.select(F.lower("name").alias("value")).distinct(), climate_bound
    )
    elements = attributes.select(
        "name", F.explode("climat").alias("_element")
    ).select("name", F.lower("_element").alias("value")).filter(F.col("value").isNotNull())
    bad_climates = (
        elements.join(known_climates, "value", "left_anti")
        .groupBy("value").agg(F.countDistinct("name").alias("records"))
        .withColumn("kind", F.lit("climate"))
    )
    return bad_continents.unionByName(bad_climates).select(
        "kind", "value", F.col("records").cast("bigint")
    )


# --------------------------------------------------------------------------- jobs


def build_dimensions(inputs) -> dict[str, DataFrame]:
    """All dimension tables (and the GDP lookup) of one data folder, built lazily."""
    b = inputs.bounds
    climat_type = build_climat_type(inputs.table("climate_types"))
    country = build_country(
        inputs.table("country_payload"), inputs.table("gdp_payload"),
        inputs.table("country_attributes"), bounds=b,
    )
    return {
        "disease": build_disease(inputs.table("disease_catalog")),
        "climat_type": climat_type,
        "continent": build_continent(inputs.spark),
        "region": build_region(inputs.table("country_attributes"), b["country_attributes"]),
        "country": country,
        "country_climat_type": build_country_climat_type(
            inputs.table("country_attributes"), climat_type, country, bounds=b
        ),
        "gdp": build_gdp(inputs.table("gdp_payload")),
    }


def _dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from epiforge.plans.context import Inputs

    return Inputs(spark, data_dir).dims


def require_countries(country: DataFrame) -> None:
    """Fail before anything is written if the build left no country."""
    if country.isEmpty():
        raise RuntimeError("no country survived the build; the country table is left unchanged")


def build_disease_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the disease table from the keyed disease document; the facts, which refer to it, are emptied."""
    store = TableStore(spark)
    store.write("statement", spark.createDataFrame([], WAREHOUSE_SCHEMAS["statement"]))
    return store.replace("disease", build_disease(read_input(spark, data_dir, "disease_catalog")))


def build_climat_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the climate-type table, ids by list position."""
    return TableStore(spark).replace("climat_type", build_climat_type(read_input(spark, data_dir, "climate_types")))


def build_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the health-region table from the attribute document."""
    return TableStore(spark).replace("region", _dims(spark, data_dir)["region"])


def build_gdp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP lookup in dollars per ISO3 code."""
    return build_gdp(read_input(spark, data_dir, "gdp_payload"))


def build_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the country table, unless no country survives the build."""
    country = _dims(spark, data_dir)["country"]
    require_countries(country)
    return TableStore(spark).replace("country", country)


def build_country_climat_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the country-to-climate bridge."""
    return TableStore(spark).replace("country_climat_type", _dims(spark, data_dir)["country_climat_type"])


def region_key_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute keys unreachable by title case, with the countries they strand."""
    return region_key_mismatches(
        read_input(spark, data_dir, "country_attributes"), read_input(spark, data_dir, "country_payload")
    )


def unmatched_dimension_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown continent and climate names, as a table instead of log lines."""
    return unmatched_dimension_keys(
        read_input(spark, data_dir, "country_payload"),
        read_input(spark, data_dir, "country_attributes"),
        read_input(spark, data_dir, "climate_types"),
    )


def insert_ignore_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continent table after adding the continents that the country payload names first, in payload order.

    Names that the table holds, from the start or from an earlier record, are skipped without an error, as are empty
    names and those over 50 characters. New ids follow the highest one without gaps.
    """
    base = build_continent(spark)
    payload = read_input(spark, data_dir, "country_payload")
    named = payload.select("pos", normalize_name(first_element("continents")).alias("name")).where("length(name) BETWEEN 1 AND 50")
    new = named.groupBy("name").agg(F.min("pos").alias("pos")).join(F.broadcast(base), "name", "left_anti")
    numbered = assign_ids(new, ["pos"], "id_continent", start=len(CONTINENTS) + 1, id_type="int", bound=count_rows(spark, data_dir, ["country_payload"])["country_payload"])
    store = TableStore(spark, f"{warehouse_root(spark)}/changes/insert_ignore_continents")
    return store.replace("continent", base.unionByName(numbered.select("id_continent", "name")))


def list_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country with GDP as a plain number, as the country list returns it."""
    from epiforge.functions import parse_money

    country = _dims(spark, data_dir)["country"]
    return country.withColumn("pib", parse_money(F.col("pib").cast("string")))


def list_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disease, region, continent, climate type and country-climate pair, in one shape."""
    from epiforge.plans.context import Inputs

    dims = Inputs(spark, data_dir).dims
    key = {"disease": "id_disease", "region": "id_region", "continent": "id_continent", "climat_type": "id_climat_type"}
    text = F.lit(None).cast("string")
    parts = [
        dims[resource].select(
            F.lit(resource).alias("resource"), F.col(column).cast("string").alias("row_key"), "name",
            (F.col("description") if resource == "climat_type" else text).alias("description"),
            (F.col("is_pandemic") if resource == "disease" else F.lit(None).cast("boolean")).alias("is_pandemic"),
        )
        for resource, column in key.items()
    ]
    pair = F.concat_ws("/", F.col("id_climat_type").cast("string"), F.col("id_country").cast("string"))
    parts.append(dims["country_climat_type"].select(
        F.lit("country_climat_type").alias("resource"), pair.alias("row_key"), text.alias("name"), text.alias("description"),
        F.lit(None).cast("boolean").alias("is_pandemic"),
    ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

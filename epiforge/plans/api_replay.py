"""The request log replayed: every write sees all earlier ones, across all tables.

Whether a write succeeds hangs on a few counts at its moment: does its target exist, do the rows it refers to, is its name or
pair taken, do others refer to what it deletes, and how many rows its table has numbered. Every successful write changes such
counts. The log is cut into blocks of successive requests, and tasks replay all blocks at once, each from the counts that the blocks before
it left in the last round. After a round, one more block from the top is surely right; once the blocks leave the same
counts as before, every outcome is the one that a replay of the whole log in order would give.

So there are never more rounds than blocks, however long the chains of requests that overturn each other, and no task holds more than a block.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiforge.operators.checks import is_json_object
from epiforge.plans.api_log import (
    CHILDREN, LINK_KEYS, PRIMARY_KEYS, ApiContext, _dimension_values, _json_type, _statement_values, body_has, body_value,
    changed_tables, decimal_int, json_integer, request_row_violations, validate_bodies,
)
from epiforge.session import materialize

LINKS = "country_climat_type"
UNIQUE_NAMES = {"continent": 50, "climat_type": 255}
SUCCESS = ("inserted", "updated", "deleted")
BLOCK = 200_000  # requests that one task replays
FIRST = -1  # block of what the tables held before the log

# Child table -> (parent table, referring column).
PARENTS = {child: [(parent, column) for parent, referring in CHILDREN.items() for table, column in referring if table == child]
           for child in ("statement", "country", LINKS)}


def _count_of(kind: str, table: str | Column, key: Column) -> Column:
    """Name of a count: rows that ``exist`` under a key, ``refs`` to a row, rows that bear a ``name``, or ``ids`` given by a table."""
    return F.concat_ws(":", F.lit(kind), F.lit(table) if isinstance(table, str) else table, key.cast("string"))


def _held(table: str, value) -> Column:
    """Counts that a row of ``table`` holds up while it exists; ``value`` gives its columns."""
    counts = [F.when(value(column).isNotNull(), _count_of("refs", parent, value(column))) for parent, column in PARENTS.get(table, [])]
    if table in UNIQUE_NAMES:
        counts.append(F.when(value("name").isNotNull(), _count_of("name", table, value("name"))))
    return F.array_compact(F.array(*counts)) if counts else F.array().cast("array<string>")


def _pair(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), F.concat_ws("/", a.cast("string"), b.cast("string")))


def log_writes(ctx: ApiContext) -> DataFrame:
    """Every routed write: ``seq, resource, op, target`` and ``moved_to`` (keys as text), ``bad``, ``holds, let_go`` and ``body``.

    ``bad`` tells what is wrong with a request whatever the tables hold. ``holds`` are the counts that the new row holds up, and
    ``let_go`` those of a pair that is moved or deleted.
    """
    name, resource = body_value("name"), F.col("resource")
    single, is_link = resource.isin(*PRIMARY_KEYS), resource == LINKS
    pair_path = F.when(F.col("rest").rlike("^-?[0-9]+/-?[0-9]+$"), F.split("rest", "/"))
    old = [pair_path[i].try_cast("int") for i in (0, 1)]
    insert = F.col("method") == "POST"
    routed = F.when(insert, F.col("rest").isNull()).when(is_link, F.col("rest").rlike("^[^/]+/[^/]+$")).otherwise(F.col("rest").isNotNull())
    requests = validate_bodies(ctx.requests.where(F.col("method").isin("POST", "PUT", "DELETE") & (single | is_link) & routed))
    violated = request_row_violations(ctx).where("rule != 'foreign_key'").select("seq").distinct().withColumn("violated", F.lit(True))

    new = [F.when(insert, json_integer(LINK_KEYS["POST"][i])).otherwise(json_integer(LINK_KEYS["PUT"][i])) for i in (0, 1)]
    target = F.when(single & ~insert, decimal_int(F.col("rest"), positive=True).cast("string")).when(is_link, F.when(insert, _pair(*new)).otherwise(_pair(*old)))
    incomplete = F.col("malformed") | F.col("missing_key").isNotNull()
    wrong = (
        F.when(F.col("method") == "DELETE", False)
        .when(is_link, ~is_json_object(F.col("body")) | _pair(*new).isNull() | ~(insert | (body_has(LINK_KEYS["PUT"][0]) & body_has(LINK_KEYS["PUT"][1]))))
        .when(insert & resource.isin(*UNIQUE_NAMES), F.col("malformed") | name.isNull() | (F.length(name) > F.when(resource == "continent", 50).otherwise(255)))
        .when(resource.isin("statement", "country"), incomplete | F.col("violated").isNotNull())
        .when(insert & (resource == "disease"), incomplete | name.isNull() | ~F.coalesce(_json_type("is_pandemic") == "BOOLEAN", F.lit(False)))
        .when(insert & (resource == "region"), incomplete | name.isNull() | (F.length(name) > 50))
        .otherwise(incomplete)
    )
    # A reference that is no whole number refers to a row that never exists.
    reference = lambda column: F.when(body_value(column).isNotNull(), F.coalesce(F.when(body_value(column).rlike("^-?[0-9]+$"), body_value(column).try_cast("bigint").cast("string")), F.lit("?")))
    body_column = lambda column: name if column == "name" else reference(column)
    holds = F.when(is_link, _held(LINKS, lambda column: new[LINK_KEYS["POST"].index(column)]))
    for table in PRIMARY_KEYS:
        holds = holds.when(resource == table, _held(table, body_column))
    return requests.join(violated, "seq", "left").select(
        "seq", "resource", F.when(insert, "insert").when(F.col("method") == "PUT", "update").otherwise("delete").alias("op"),
        target.alias("target"), F.when(is_link & (F.col("method") == "PUT"), _pair(*new)).alias("moved_to"),
        F.coalesce(wrong | (target.isNull() & ~(single & insert)), F.lit(True)).alias("bad"),
        F.when(F.col("method") != "DELETE", holds).alias("holds"),
        F.when(is_link & ~insert, _held(LINKS, lambda column: old[LINK_KEYS["POST"].index(column)])).alias("let_go"), "body",
    )


def first_counts(ctx: ApiContext, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the tables hold before the log: its counts (``count, delta``), and ``row, version`` of the rows that it changes.

    The facts are only read for their references, which are summed, and for the rows that requests name.
    """
    counts, versions = [], []
    for table, pk in PRIMARY_KEYS.items():
        rows = ctx.tables[table]
        counts.append(rows.agg(F.coalesce(F.max(pk), F.lit(0)).cast("long").alias("delta")).select(F.lit(f"ids:{table}").alias("count"), "delta"))
        named = writes.where((F.col("resource") == table) & (F.col("op") != "insert")).select(F.col("target").cast("long").alias(pk)).where(f"{pk} IS NOT NULL").distinct()
        changed = rows.join(named, pk, "left_semi")
        versions.append(changed.select(F.concat_ws(":", F.lit(table), F.col(pk).cast("string")).alias("row"), _held(table, F.col).alias("version")))
        existing = changed if table == "statement" else rows
        counts.append(existing.select(_count_of("exist", table, F.col(pk)).alias("count"), F.lit(1).cast("long").alias("delta")))
    links = ctx.tables[LINKS]
    counts.append(links.select(_count_of("exist", LINKS, _pair(F.col("id_climat_type"), F.col("id_country"))).alias("count"), F.lit(1).cast("long").alias("delta")))
    for table in (*PRIMARY_KEYS, LINKS):
        columns = [column for _, column in PARENTS.get(table, [])] + ["name"] * (table in UNIQUE_NAMES)
        for column in columns:  # summed by column value before it is turned into text
            summed = ctx.tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("delta"))
            only = lambda wanted, column=column: F.col(column) if wanted == column else F.lit(None).cast("string")
            counts.append(summed.select(F.explode(_held(table, only)).alias("count"), "delta"))
    return materialize(_union(counts)), materialize(_union(versions))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _asked(log: DataFrame) -> DataFrame:
    """The counts and row versions (``block, name``) that the requests of each block may ask for."""
    resource, none = F.col("resource"), F.array().cast("array<string>")
    held = F.coalesce("holds", none)
    single, insert = resource != LINKS, F.col("op") == "insert"
    parents = F.transform(F.filter(held, lambda name: name.startswith("refs:")), lambda name: F.concat(F.lit("exist"), F.substring(name, 5, 1 << 30)))
    others = F.array_compact(F.array(
        *(F.when(F.col(key).isNotNull(), _count_of("exist", resource, F.col(key))) for key in ("target", "moved_to")),
        F.when(single & (F.col("op") == "delete"), _count_of("refs", resource, F.col("target"))),
        F.when(single & insert, F.concat(F.lit("ids:"), resource)), F.when(single & ~insert, F.concat_ws(":", resource, "target")),
    ))
    names = F.concat(parents, F.filter(held, lambda name: name.startswith("name:")), others)
    return log.where(~F.col("bad")).select("block", F.explode(names).alias("name")).distinct()


def _replay_block(requests: pa.Table, before: pa.Table) -> pa.Table:
    """Task function: the outcomes of a block's requests, one after the other, and what they change in all."""
    now = Counter({name: value for name, value in zip(before["name"].to_pylist(), before["value"].to_pylist()) if value})
    versions = {name: version for name, version in zip(before["name"].to_pylist(), before["version"].to_pylist()) if version is not None}
    changes, written, outcomes, keys = Counter(), {}, [], []
    requests = requests.sort_by("seq")
    for part in requests.select(["resource", "op", "target", "moved_to", "bad", "holds", "let_go"]).to_batches(max_chunksize=10_000):
        for resource, op, target, moved_to, bad, holds, let_go in zip(*(column.to_pylist() for column in part.columns)):
            holds, exist, numbered = holds or [], f"exist:{resource}:", op == "insert" and resource != LINKS
            gone = [] if op == "insert" else let_go if let_go is not None else versions.get(f"{resource}:{target}", [])
            key = None if numbered else moved_to or target
            taken = [name for name in holds if name.startswith("name:") and name not in gone]  # a row may keep its own name
            if resource == LINKS and op != "delete":
                taken.append(f"{exist}{key}")
            if bad or any(now[f"exist{name[4:]}"] < 1 for name in holds if name.startswith("refs:")):
                outcome = "invalid"
            elif op != "insert" and now[exist + target] < 1:
                outcome = "not_found"
            elif any(now[name] > 0 for name in taken):
                outcome = "conflict"
            elif op == "delete" and resource != LINKS and now[f"refs:{resource}:{target}"] > 0:
                outcome = "restricted"
            else:
                outcome = {"insert": "inserted", "update": "updated", "delete": "deleted"}[op]
                change = [(name, -1) for name in gone] + [(name, 1) for name in holds]
                if numbered:
                    key = str(now[f"ids:{resource}"] + 1)
                    change.append((f"ids:{resource}", 1))
                if op == "delete" or moved_to:
                    change.append((exist + target, -1))
                if op == "insert" or moved_to:
                    change.append((exist + key, 1))
                for name, delta in change:
                    now[name] += delta
                    changes[name] += delta
                if resource != LINKS and op != "delete":
                    versions[f"{resource}:{key}"] = written[f"{resource}:{key}"] = holds
            outcomes.append(outcome)
            keys.append(key)
    left = [(name, delta, None) for name, delta in changes.items() if delta] + [(name, None, holds) for name, holds in written.items()]
    names, deltas, holds = zip(*left) if left else ([], [], [])
    more, none = len(left), [None] * len(outcomes)
    return pa.table({
        "block": pa.array([requests["block"][0].as_py()] * (len(outcomes) + more), pa.int32()),
        "seq": pa.array(requests["seq"].to_pylist() + [None] * more, pa.int64()),
        "outcome": pa.array(outcomes + [None] * more, pa.string()), "key": pa.array(keys + [None] * more, pa.string()),
        "name": pa.array([*none, *names], pa.string()), "delta": pa.array([*none, *deltas], pa.int64()), "version": pa.array([*none, *holds], pa.list_(pa.string())),
    })


def settle(writes: DataFrame, counts: DataFrame, versions: DataFrame, block: int = BLOCK) -> DataFrame:
    """``writes`` with ``outcome`` and ``key``: blocks of about ``block`` requests are replayed in rounds until they leave the same counts."""
    blocks = max(1, -(-writes.count() // block))
    log = materialize(writes.repartitionByRange(blocks, "seq").withColumn("block", F.spark_partition_id()))
    asked = materialize(_asked(log))
    first = materialize(_union([counts.withColumnRenamed("count", "name"), versions.withColumnRenamed("row", "name")]).withColumn("block", F.lit(FIRST)))
    past = Window.partitionBy("name").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    left, mark = first, None
    for _ in range(blocks):
        known = _union([left, asked.withColumn("asked", F.lit(True))]).select(
            "block", "name", "asked", F.sum("delta").over(past).alias("value"), F.last("version", ignorenulls=True).over(past).alias("version"))
        replayed = materialize(log.groupBy("block").cogroup(known.where("asked").drop("asked").groupBy("block")).applyInArrow(
            _replay_block, "block int, seq long, outcome string, key string, name string, delta long, version array<string>"))
        changes = replayed.where("name IS NOT NULL").select("block", "name", "delta", "version")
        before, mark = mark, changes.agg(F.sum(F.xxhash64("block", "name", "delta", "version").cast("decimal(38,0)"))).first()[0]
        if mark == before:
            break
        left = first.unionByName(changes, allowMissingColumns=True)
    return log.drop("block").join(replayed.where("seq IS NOT NULL").select("seq", "outcome", "key"), "seq")


def final_tables(ctx: ApiContext, settled: DataFrame) -> dict[str, DataFrame]:
    """All tables that requests can change, after the last request."""
    done = settled.where(F.col("outcome").isin(*SUCCESS))
    tables = {}
    for table, pk in PRIMARY_KEYS.items():
        base = ctx.tables[table]
        mine = done.where(F.col("resource") == table)
        last = mine.groupBy(F.col("key").try_cast(base.schema[pk].dataType).alias(pk)).agg(F.max_by(F.struct("op", "body"), "seq").alias("last")).select(pk, "last.*")
        values = _statement_values() if table == "statement" else _dimension_values(table)
        left = last.where("op != 'delete'").select(pk, *values)
        tables[table] = base.join(last, pk, "left_anti").unionByName(left.select(*base.columns))
    pairs = done.where(F.col("resource") == LINKS)
    events = [pairs.where(condition).select(F.split(column, "/").alias("pair"), F.lit(delta).alias("delta")) for condition, column, delta in (
        ("op != 'delete'", "key", 1), ("op != 'insert'", "target", -1))]
    events.append(ctx.tables[LINKS].select(F.array(F.col("id_climat_type").cast("string"), F.col("id_country").cast("string")).alias("pair"), F.lit(1).alias("delta")))
    left = _union(events).groupBy("pair").agg(F.sum("delta").alias("rows")).where("rows > 0")
    tables[LINKS] = left.select(F.col("pair")[0].cast("int").alias("id_climat_type"), F.col("pair")[1].cast("int").alias("id_country"))
    return tables


def replay_api_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged write in order, each seeing all earlier ones; returns ``seq, resource, op, outcome, key``.

    ``key`` is the row written (climate and country for a pair), also by an insert that was numbered. The tables as they are after the last request are
    written to this job's folder.
    """
    ctx = ApiContext(spark, data_dir)
    writes = materialize(log_writes(ctx))
    settled = materialize(settle(writes.drop("body"), *first_counts(ctx, writes)).join(writes.select("seq", "body"), "seq"))
    store = changed_tables(spark, "replay_api_log")
    for name, table in final_tables(ctx, settled).items():
        store.write(name, table)
    return settled.select("seq", "resource", "op", "outcome", F.when(F.col("outcome").isin(*SUCCESS), F.col("key")).alias("key"))

"""The replayed request log against a plain replay, one request at a time. All requests are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from fixtures import write_inputs

from epiforge.plans import api_replay
from epiforge.plans.api_log import ApiContext
from epiforge.plans.api_replay import final_tables, first_counts, log_writes, replay_api_log, settle
from epiforge.plans.warehouse import WAREHOUSE_TABLES
from epiforge.session import materialize

PARENTS = {"statement": {"id_disease": "disease", "id_country": "country"}, "country": {"id_continent": "continent", "id_region": "region"}}
CHILDREN = {"country": [("statement", "id_country")], "disease": [("statement", "id_disease")], "region": [("country", "id_region")], "continent": [("country", "id_continent")], "climat_type": []}


def _requests(count: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    id_of = lambda most: pick.choice([*range(1, most), 99])

    def body(table: str) -> dict:
        if table == "statement":
            return {"_date": "2021-01-0%d" % pick.randint(1, 9), "confirmed": pick.randint(0, 99), "deaths": 1, "recovered": None, "active": 0,
                    "id_disease": id_of(8), "id_country": pick.choice([None, id_of(6)])}
        if table == "country":
            return {"name": pick.choice("pqr"), "iso_code": "XXA", "population": 5, "pib": "$1,000.5", "id_continent": id_of(11), "id_region": pick.choice([None, id_of(6)])}
        if table == "disease":
            return {"name": pick.choice("dgh"), "is_pandemic": pick.choice([True, False])}
        return {"name": pick.choice(["asia", "north", "south", "east", "arid", "x" * 300 if table != "region" else "y"])}

    out = []
    for seq in range(count):
        table = pick.choice(["statement"] * 4 + ["country", "disease", "region", "continent", "climat_type"] + ["country_climat_type"] * 3)
        method, text = pick.choice(["POST", "POST", "PUT", "DELETE"]), None
        pair = f"{id_of(4)}/{id_of(4)}"
        rest = "" if method == "POST" else f"/{pair}" if table == "country_climat_type" else f"/{id_of(16 if table == 'statement' else 12)}"
        if method != "DELETE":
            if table == "country_climat_type":
                prefix = "" if method == "POST" else "new_"
                text = json.dumps({f"{prefix}id_climat_type": id_of(4), f"{prefix}id_country": id_of(4)})
            else:
                text = json.dumps(body(table))
            text = pick.choice([text] * 15 + ["{}", "junk"])
        out.append((seq * 3, datetime(2023, 4, 1), method, f"/api/{table}{rest}", text))
    return out


def _replay(requests: list[tuple], tables: dict[str, dict], links: set) -> list[tuple]:
    """The same log, one request after the other, on plain dictionaries of rows by id."""
    numbered = {table: max(rows, default=0) for table, rows in tables.items()}
    outcomes = []
    for seq, _, method, path, text in requests:
        _, _, table, *rest = path.split("/")
        try:
            body = json.loads(text) if text else None
        except ValueError:
            body = None
        if table == "country_climat_type":
            old = tuple(map(int, rest))
            prefix = "" if method == "POST" else "new_"
            new = body and (body.get(f"{prefix}id_climat_type"), body.get(f"{prefix}id_country"))
            if method != "DELETE" and not (new and new[0] in tables["climat_type"] and new[1] in tables["country"]):
                outcome = "invalid"
            elif method != "POST" and old not in links:
                outcome = "not_found"
            elif method != "DELETE" and new in links:
                outcome = "conflict"
            else:
                outcome = {"POST": "inserted", "PUT": "updated", "DELETE": "deleted"}[method]
                links -= {old}
                links |= {new} if method != "DELETE" else set()
            outcomes.append((seq, outcome))
            continue
        rows, key = tables[table], int(rest[0]) if rest else None
        if method == "DELETE":
            referred = any(row[column] == key for child, column in CHILDREN[table] for row in tables[child].values()) if table in CHILDREN else False
            referred |= any(pair[{"climat_type": 0, "country": 1}[table]] == key for pair in links) if table in ("climat_type", "country") else False
            outcome = "not_found" if key not in rows else "restricted" if referred else "deleted"
            if outcome == "deleted":
                del rows[key]
            outcomes.append((seq, outcome))
            continue
        limit = {"continent": 50, "climat_type": 255, "region": 50}.get(table) if method == "POST" else None
        if not body or any(body[c] is not None and body[c] not in tables[parent] for c, parent in PARENTS.get(table, {}).items()) or (limit and len(body["name"]) > limit):
            outcome = "invalid"
        elif method == "PUT" and key not in rows:
            outcome = "not_found"
        elif table in ("continent", "climat_type") and any(row["name"] == body["name"] and i != key for i, row in rows.items()):
            outcome = "conflict"
        else:
            outcome = "inserted" if method == "POST" else "updated"
            if method == "POST":
                key = numbered[table] = numbered[table] + 1
            rows[key] = body
        outcomes.append((seq, outcome))
    return outcomes


@pytest.mark.parametrize("seed, block", [(1, 100_000), (2, 20)])
def test_replay_equals_one_request_at_a_time(spark, tmp_path, seed, block):
    requests = _requests(400, seed)
    folder = write_inputs(spark, str(tmp_path), api_requests=requests)
    ctx = ApiContext(spark, folder)
    tables = {table: {row[f"id_{table}"]: row.asDict() for row in ctx.tables[table].collect()} for table in ("statement", *CHILDREN)}
    links = {tuple(row) for row in ctx.tables["country_climat_type"].collect()}
    expected = _replay(requests, tables, links)
    assert {"inserted", "updated", "deleted", "invalid", "not_found", "conflict", "restricted"} == {outcome for _, outcome in expected}

    writes = log_writes(ctx)
    settled = settle(writes.drop("body"), *first_counts(ctx, writes), block=block)
    assert sorted((row.seq, row.outcome) for row in settled.collect()) == expected
    final = final_tables(ctx, settled.join(writes.select("seq", "body"), "seq"))
    assert {tuple(row) for row in final["country_climat_type"].collect()} == links and final["country_climat_type"].count() == len(links)
    for table, rows in tables.items():
        columns = {"statement": ("confirmed", "id_disease", "id_country"), "country": ("name", "id_continent", "id_region")}.get(table, ("name",))
        assert {row[f"id_{table}"]: [row[c] for c in columns] for row in final[table].collect()} == {i: [row[c] for c in columns] for i, row in rows.items()}
        assert final[table].count() == len(rows)


def test_replay_writes_all_tables(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), api_requests=_requests(30, 3) + [(1000, datetime(2023, 4, 1), "GET", "/api/disease/1", None)])
    from epiforge.plans.api_log import changed_tables

    assert replay_api_log(spark, folder).count() == 30
    assert all(changed_tables(spark, "replay_api_log").exists(table) for table in WAREHOUSE_TABLES)


def test_a_chain_of_requests_takes_no_more_rounds_than_blocks(spark, tmp_path, monkeypatch):
    """Every request takes the name that the one before it gave up, so each hangs on all earlier ones."""
    names = {row.id_continent: row.name for row in ApiContext(spark, write_inputs(spark, str(tmp_path / "first"))).tables["continent"].collect()}
    free, requests = "free", []
    for seq in range(40):
        continent = sorted(names)[seq % len(names)]
        requests.append((seq, datetime(2023, 4, 1), "PUT", f"/api/continent/{continent}", json.dumps({"name": free})))
        free, names[continent] = names[continent], free
    ctx = ApiContext(spark, write_inputs(spark, str(tmp_path / "log"), api_requests=requests))
    writes = materialize(log_writes(ctx))
    counts, versions = first_counts(ctx, writes)
    written = []
    monkeypatch.setattr(api_replay, "materialize", lambda rows: written.append(rows) or materialize(rows))
    assert {row.outcome for row in settle(writes, counts, versions, block=20).collect()} == {"updated"}
    assert len(written) <= 3 + 2  # the log, what it asks for, the first counts, and a round for each block

"""Edits kept over a refresh, against a plain replay. All reports and requests are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime

import pytest
from fixtures import COVID, write_inputs
from test_api_replay import _replay, _requests

from epiforge.plans.api_log import MEASURES, ApiContext, changed_tables
from epiforge.plans.context import Inputs
from epiforge.plans.corrections import facts_before, refresh_keeping_edits
from epiforge.plans.warehouse import statements_frame

# Late reports: more cases on a day that has some, a day without any so far, and one that changes nothing.
LATE = [("Aland", "2020-01-22", "4", "0", "0", "4"), ("Bora-Nui", "2020-01-25", "9", "1", "0", "8"), ("Aland", "2020-01-23", "0", "0", "0", "0")]


def _feed(with_late: bool = True) -> list[tuple]:
    rows = [(None, place, None, None, day, *cells, None, "feed/daily.csv") for _, place, day, *cells in COVID]
    return rows + [(None, place, None, None, day, *cells, None, "feed/late_daily.csv") for place, day, *cells in LATE if with_late]


def _values(row: dict) -> tuple:
    day = row["_date"]
    return (date.fromisoformat(day) if isinstance(day, str) else day, *(None if row.get(m) is None else int(row[m]) for m in MEASURES), row["id_disease"], row["id_country"])


def _key(row: dict) -> tuple:
    return row["id_disease"], row["id_country"], row["_date"]


@pytest.mark.parametrize("seed", [1, 5])
def test_edits_survive_a_refresh(spark, tmp_path, seed):
    requests = [r for r in _requests(150, seed) if "/statement" in r[3] and not r[3].endswith("/statement/1")]
    first = {"_date": "2020-01-22", "confirmed": 18, "deaths": 1, "recovered": 3, "active": 14, "id_disease": 1, "id_country": 1}
    requests.append((1000, datetime(2023, 4, 1), "PUT", "/api/statement/1", json.dumps(first)))  # late members change this fact
    folder = write_inputs(spark, str(tmp_path), covid_daily=_feed(), api_requests=requests)
    ctx = ApiContext(spark, folder)
    old = {row.id_statement: row.asDict() for row in facts_before(spark, folder, "late").collect()}
    new = {_key(row): row.asDict() for row in statements_frame(ctx.inputs).collect()}
    assert len(new) == len(old) + 1

    tables = {table: {row[f"id_{table}"]: row.asDict() for row in ctx.tables[table].collect()} for table in ("country", "disease", "region", "continent", "climat_type")}
    final = dict(old)
    _replay(requests, tables | {"statement": final}, set())
    edited = {i for i, row in old.items() if final.get(i) is not row}
    expected = Counter(("feed", *_values(row), False) for key, row in new.items() if key not in {_key(old[i]) for i in edited})
    for i, row in final.items():
        if i not in old or i in edited:
            changed = i in old and any(old[i][m] != new[_key(old[i])][m] for m in MEASURES)
            expected["edit", *_values(row), changed] += 1
    assert {row[-1] for row in expected if row[0] == "edit"} == {True, False}

    merged = refresh_keeping_edits(spark, folder)
    assert Counter(tuple(row) for row in merged.collect()) == expected
    written = changed_tables(spark, "refresh_keeping_edits").read("statement")
    assert written.count() == written.select("id_statement").distinct().count() == sum(expected.values())


def test_without_edits_a_refresh_is_a_plain_load(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), covid_daily=_feed())
    refresh_keeping_edits(spark, folder)
    written = changed_tables(spark, "refresh_keeping_edits").read("statement")
    facts = statements_frame(ApiContext(spark, folder).inputs)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, facts.collect()), key=lambda row: row[0])


def test_earlier_facts_are_built_without_reading_the_feeds_again(spark, tmp_path, monkeypatch):
    folder = write_inputs(spark, str(tmp_path), covid_daily=_feed())
    facts = statements_frame(ApiContext(spark, folder).inputs).count()
    read = Inputs._read
    monkeypatch.setattr(Inputs, "_read", lambda self, name: pytest.fail(f"{name} is read") if name == "covid_daily" else read(self, name))
    assert facts_before(spark, folder, "late").count() == facts - 1

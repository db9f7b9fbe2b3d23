"""Request-log jobs: an outcome for every request, and the tables they write.

All requests are made up for the tests; the warehouse is that of ``fixtures``.
"""

from __future__ import annotations

import json

import pytest
from fixtures import write_inputs

from epiforge.plans import api_log
from epiforge.session import warehouse_root
from epiforge.sources import TableStore


def fact(**changed) -> str:
    return json.dumps({"_date": "2020-02-01", "confirmed": 1, "deaths": 0, "recovered": 0, "active": 1, "id_disease": 1, "id_country": 1} | changed)


LINK = "/api/country_climat_type"
REQUESTS = {
    1: ("GET", "/api/statement/3", None),
    2: ("GET", "/api/statement/999", None),
    3: ("GET", "/api/country/name/aland", None),
    4: ("GET", "/swagger/region/x", None),
    5: ("GET", "/api/country/name/what?", None),
    6: ("GET", "/api/country/name/Aland", None),
    7: ("GET", f"{LINK}/6/1", None),
    8: ("GET", f"{LINK}/6", None),
    9: ("GET", f"{LINK}/-1/1", None),
    10: ("GET", "/api/statements?page=2&per_page=5", None),
    11: ("GET", "/api/statements?page=0", None),
    20: ("POST", "/api/statement", fact()),
    21: ("POST", "/api/statement", "{'confirmed': 1}"),
    22: ("POST", "/api/statement", fact(id_disease=99)),
    23: ("POST", "/swagger/statement", fact()),
    30: ("PUT", "/api/statement/1", fact(confirmed=50)),
    31: ("PUT", "/api/statement/1", fact(confirmed=60, id_disease=2, id_country=2)),
    32: ("PUT", "/api/statement/77", fact(confirmed=70)),
    33: ("PUT", "/api/statement/x", fact()),
    40: ("DELETE", "/api/statement/2", None),
    41: ("DELETE", "/api/statement/99", None),
    42: ("DELETE", "/api/statement/x", None),
    50: ("POST", "/api/disease", '{"name": "flu", "is_pandemic": "true"}'),
    51: ("POST", "/api/disease", '{"name": "flu", "is_pandemic": false}'),
    52: ("POST", "/api/region", '{"name": "new zone"}'),
    53: ("POST", "/api/region", '{"name": "y"} junk'),
    54: ("POST", "/api/country", '{"name": "cay", "iso_code": "CAY", "population": 5, "id_continent": 1, "pib": "$1,000.50"}'),
    60: ("POST", "/api/continent", '{"name": "asia"}'),
    61: ("POST", "/api/continent", '{"name": "atlantis"}'),
    62: ("POST", "/api/continent", '{"name": "atlantis"}'),
    63: ("POST", "/api/continent", '{"name": null}'),
    70: ("PUT", "/api/region/1", '{"name": "renamed"}'),
    71: ("PUT", "/api/continent/1", '{"name": "asia"}'),
    72: ("PUT", "/api/disease/9", '{"name": "z", "is_pandemic": true}'),
    73: ("PUT", "/api/region/1", "{}"),
    80: ("POST", LINK, '{"id_climat_type": 1, "id_country": 1}'),
    81: ("POST", LINK, '{"id_climat_type": "1", "id_country": 2}'),
    82: ("POST", LINK, '{"id_climat_type": 6, "id_country": 1}'),
    83: ("POST", LINK, '{"id_climat_type": 1, "id_country": 1}'),
    90: ("PUT", f"{LINK}/6/1", '{"new_id_climat_type": 7, "new_id_country": 1}'),
    91: ("PUT", f"{LINK}/6", '{"new_id_climat_type": 8, "new_id_country": 1}'),
    92: ("PUT", f"{LINK}/-1/1", '{"new_id_climat_type": 8, "new_id_country": 1}'),
    93: ("PUT", f"{LINK}/4/2", '{"new_id_climat_type": 9, "new_id_country": 2}'),
    94: ("PUT", f"{LINK}/4/2", '{"new_id_climat_type": "8", "new_id_country": 2}'),
    100: ("DELETE", f"{LINK}/9/2", None),
    101: ("DELETE", f"{LINK}/1/1", None),
    102: ("DELETE", f"{LINK}/x/1", None),
    110: ("DELETE", "/api/region/2", None),
    111: ("DELETE", "/api/continent/2", None),
    112: ("DELETE", "/api/disease/1", None),
    113: ("DELETE", "/api/climat_type/1", None),
    114: ("DELETE", "/api/country/9", None),
}


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    rows = [(seq, None, *request) for seq, request in REQUESTS.items()]
    return write_inputs(spark, str(tmp_path_factory.mktemp("log")), api_requests=rows)


def changed(spark, job: str, table: str) -> set[tuple]:
    """Rows of a table as the job wrote it."""
    return {tuple(row) for row in TableStore(spark, f"{warehouse_root(spark)}/changes/{job}").read(table).collect()}


def test_reads(spark, log_dir):
    by_id = {r.seq: r for r in api_log.get_rows_by_id(spark, log_dir).collect()}
    assert {seq: r.found for seq, r in by_id.items()} == {1: True, 2: False, 4: False}
    assert json.loads(by_id[1].record)["confirmed"] == 20
    assert {(r.seq, r.name, r.id) for r in api_log.get_rows_by_name(spark, log_dir).collect()} == {(3, "aland", 1), (5, "what?", None), (6, "Aland", None)}
    assert {tuple(r) for r in api_log.get_link_by_key(spark, log_dir).collect()} == {(7, 6, 1, True), (9, -1, 1, False)}
    pages = {r.seq: (r.status, r.n_rows, r.first_id, r.last_id) for r in api_log.page_statements(spark, log_dir).collect()}
    assert pages == {10: ("ok", 5, 6, 10), 11: ("invalid", None, None, None)}


def test_body_checks(spark, log_dir):
    checked = {r.seq: (r.malformed, r.missing_key) for r in api_log.validate_request_bodies(spark, log_dir).collect()}
    assert {seq for seq, (malformed, _) in checked.items() if malformed} == {21, 53}
    assert {seq: key for seq, (_, key) in checked.items() if key} == {73: "name"}
    assert {tuple(r) for r in api_log.check_request_rows(spark, log_dir).collect()} == {("statement", "foreign_key", "id_disease", 22)}


OUTCOMES = {
    "apply_statement_inserts": {20: "inserted", 21: "invalid", 22: "invalid", 23: "inserted"},
    "apply_statement_updates": {30: "updated", 31: "updated", 32: "not_found", 33: "invalid"},
    "upsert_statements": {30: "updated", 31: "updated", 32: "inserted", 33: "invalid"},
    "apply_statement_deletes": {40: "deleted", 41: "not_found", 42: "invalid"},
    "insert_dimension_rows": {50: "invalid", 51: "inserted", 52: "inserted", 53: "invalid", 54: "inserted"},
    "insert_unique_names": {60: "conflict", 61: "inserted", 62: "conflict", 63: "invalid"},
    "update_dimension_rows": {70: "updated", 71: "conflict", 72: "not_found", 73: "invalid"},
    "insert_country_climat_links": {80: "inserted", 81: "invalid", 82: "conflict", 83: "conflict"},
    "rekey_country_climat_links": {90: "updated", 92: "not_found", 93: "conflict", 94: "invalid"},
    "delete_country_climat_links": {100: "deleted", 101: "not_found", 102: "invalid"},
    "delete_with_restrict": {110: "restricted", 111: "deleted", 112: "restricted", 113: "deleted", 114: "not_found"},
}


@pytest.mark.parametrize("job", OUTCOMES)
def test_outcomes_and_written_tables(spark, log_dir, job):
    assert {r.seq: r.outcome for r in getattr(api_log, job)(spark, log_dir).collect()} == OUTCOMES[job]
    if "statement" in job:
        facts = {row[0]: row for row in changed(spark, job, "statement")}
        size, ids = {"apply_statement_inserts": (14, (13, 14)), "apply_statement_updates": (12, (1,)), "upsert_statements": (13, (1, 77)),
                     "apply_statement_deletes": (11, (1, 3))}[job]
        assert len(facts) == size and facts.keys() >= set(ids)
        if job == "apply_statement_inserts":
            assert facts[13][2:] == facts[14][2:] == (1, 0, 0, 1, None, 1, 1)
        if job == "apply_statement_updates":
            assert str(facts[1][1]) == "2020-02-01" and facts[1][2:] == (60, 0, 0, 1, None, 2, 2)
        if job == "upsert_statements":  # an existing fact keeps its date and country
            assert str(facts[1][1]) == "2020-01-22" and facts[1][2:] == (60, 0, 0, 1, None, 2, 1)
    elif job == "insert_dimension_rows":
        assert (5, "flu", False) in changed(spark, job, "disease") and (3, "new zone") in changed(spark, job, "region")
        added = next(row for row in changed(spark, job, "country") if row[0] == 3)
        assert added[1:4] == ("cay", "CAY", 5) and float(added[4]) == 1000.5 and added[5:] == (None, None, 1, None)
    elif job == "insert_unique_names":
        assert {row for row in changed(spark, job, "continent") if row[0] > 7} == {(8, "atlantis")}
    elif job == "update_dimension_rows":
        assert changed(spark, job, "region") == {(1, "renamed"), (2, "west zone")}
    elif job == "delete_with_restrict":
        assert len(changed(spark, job, "region")) == 2 and len(changed(spark, job, "continent")) == 6
        assert 1 not in {row[0] for row in changed(spark, job, "climat_type")}
    else:
        links = {"insert_country_climat_links": {(6, 1), (4, 2), (9, 2), (1, 1)}, "rekey_country_climat_links": {(7, 1), (4, 2), (9, 2)},
                 "delete_country_climat_links": {(6, 1), (4, 2)}}
        assert changed(spark, job, "country_climat_type") == links[job]


def test_missing_diseases_are_added(spark, log_dir):
    # The fixture has every disease id that the older feeds need.
    assert {r.id_disease for r in api_log.insert_missing_diseases(spark, log_dir).collect()} == {1, 2, 3, 4}

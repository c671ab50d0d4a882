"""Who left the registry, and which columns fix which, on small made-up rows."""

import datetime as dt
import itertools
import json
from collections import Counter

from camadas.operators.quality import column_dependencies
from camadas.plans import employees

SCHEMA = "response_id long, app_id string, table_name string, run_id long, page int, requested_at timestamp, status_code int, body string"


def test_only_complete_runs_delete_people(spark):
    def page(number, run, page, *people, status=200):
        body = json.dumps([{"Row ID": p, "Nome": f"{p}{run}"} for p in people])
        return number, "app", "t", run, page, dt.datetime(2024, 1, run), status, body

    landed = spark.createDataFrame([
        page(1, 1, 1, "a", "b", "", " ", None), page(2, 1, 2, "c", "d"),
        page(3, 2, 1, "a"), page(4, 2, 2, "c", status=500),  # b, c and d are not seen, but the run lacks a page
        page(5, 3, 1, "a", "c"), page(6, 3, 1, "a", "c"), page(7, 3, 2),  # complete: b and d are gone
        page(8, 4, 2, "a", "d"),  # page 1 never landed; d is back
        page(9, 5, 1, status=500),
    ], SCHEMA)
    found = {r.row_id: (r.last_run, r.deleted_run, r.state) for r in employees.sync_states(landed).collect()}
    assert found == {"a": (4, None, "unconfirmed"), "b": (1, 3, "deleted"), "c": (3, None, "unconfirmed"), "d": (4, None, "unconfirmed")}
    kept = spark.table(employees.SYNCED_TABLE)
    assert {r.row_id: r.nome for r in kept.collect()} == {"a": "a4", "b": "b1", "c": "c3", "d": "d4"}
    assert {r.state for r in employees.sync_states(landed.where("run_id <= 3")).collect() if r.row_id in "ac"} == {"present"}
    assert employees.sync_states(landed.limit(0)).count() == 0


def test_dependencies_match_brute_force(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "A", "x"), (4, None, "x"), (5, None, "null"), (6, "a", "x"), (6, "a", "x")]
    df = spark.createDataFrame(rows, "k int, v string, w string")

    def exceptions(a, b):
        pairs = Counter((r[a], r[b]) for r in rows)
        return sum(sum(n for (x, _), n in pairs.items() if x == v) - max(n for (x, _), n in pairs.items() if x == v) for v in {r[a] for r in rows})

    want = {(df.columns[a], df.columns[b]): exceptions(a, b) for a, b in itertools.permutations(range(3), 2)}
    assert {(r[0], r[1]): r[2] for r in column_dependencies(df).collect()} == want
    assert {(r[0], r[1]): r[2] for r in column_dependencies(df.union(df)).collect()} == {k: 2 * n for k, n in want.items()}
    assert [r[2] for r in column_dependencies(df.limit(0)).collect()] == [0] * 6


def test_a_row_meets_the_pairs_of_one_column_at_a_time(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    plan = column_dependencies(df)._jdf.queryExecution().analyzed().toString()
    made = [line.count("struct(i,") for line in plan.splitlines() if "Generate inline(array(" in line and "struct(i," in line]
    assert sorted(made) == [1, 2, 3, 4]

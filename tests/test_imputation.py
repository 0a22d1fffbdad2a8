"""Missing months filled from donors, against a search through all people."""

import random
import re

from strataflow.operators import impute
from strataflow.operators.impute import find_donors, month_cells
from strataflow.plans.imputation import fill_months
from strataflow import layout

SOURCES, MONTHS = ["A", "B", "C"], ["JA", "FE", "MA", "AP"]


def test_donors_match_a_full_search(spark):
    """Made-up people with few codes, so that many agree; some lack several codes around one place."""
    rng = random.Random(2)
    places = [(s, m) for s in SOURCES for m in MONTHS]
    people = {(rng.choice(["2018", "2019"]), f"p{i:03d}"): {p: None if rng.random() < 0.04 else rng.choice([1, 2, 2, 2, 2, -1]) if p[0] == "A" else 2 - (i % 3 == 0)
                                                             for p in places} for i in range(300)}
    rows = [(*k, *[codes[p] for p in places]) for k, codes in people.items()]
    schema = "y string, id string, " + ", ".join(f"{s}{m} int" for s, m in places)
    find = lambda rows: find_donors(month_cells(spark.createDataFrame(rows, schema).repartition(3), "y", "id", SOURCES, MONTHS, lambda s, m: s + m), "y", "id").collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in find(rows)}
    assert found == {tuple(r)[:4]: tuple(r)[4:] for r in find(rows[::-1])}

    wanted = {(*k, *p) for k, codes in people.items() for p in places if codes[p] is None}
    assert found.keys() == wanted and len(wanted) > 50
    for (y, person, s, m), (donors, donor, code) in found.items():
        own, i = people[y, person], MONTHS.index(m)
        around = [(t, m) for t in SOURCES if t != s] + [(s, n) for n in MONTHS[max(0, i - 1): i + 2] if n != m]
        similar = {q for (year, q), codes in people.items() if year == y and codes[s, m] is not None
                   and all(own[p] is None or own[p] == codes[p] for p in around)}
        assert donors == len(similar)
        assert (donor, code) == (None, None) if not similar else donor in similar and code == people[y, donor][s, m]


def test_filled_table_keeps_known_codes(spark):
    columns = ["meps_year", "DUPERSID", *layout.harmonized_monthly()]
    rows = [("2018", p, *[None if c in missing else 2 for c in columns[2:]]) for p, missing in (("a", ["PRXJAYY", "MCDDEYY"]), ("b", []), ("c", ["PRXJAYY"]))]
    clean = spark.createDataFrame(rows, "meps_year string, DUPERSID string, " + ", ".join(f"{c} int" for c in columns[2:]))
    codes = [("2018", "a", "PRX", "JA", 1), ("2018", "a", "MCD", "DE", -1), ("2018", "c", "PRX", "JA", None)]
    found = spark.createDataFrame(codes, "meps_year string, DUPERSID string, Source string, Month string, code int")
    out = {r.DUPERSID: r.asDict() for r in fill_months(clean, found).collect()}
    assert {p: r.pop("imputed_months") for p, r in out.items()} == {"a": ["MCDDEYY", "PRXJAYY"], "b": [], "c": []}
    assert out["a"] == dict(zip(columns, rows[1])) | {"DUPERSID": "a", "PRXJAYY": 1, "MCDDEYY": -1}
    assert out["b"] == dict(zip(columns, rows[1])) and out["c"] == dict(zip(columns, rows[2]))


def test_patterns_are_added_up_without_sorting(spark, monkeypatch):
    plans, write = {}, impute.write_table
    monkeypatch.setattr(impute, "write_table", lambda s, df, job: plans.update({job: df._jdf.queryExecution().executedPlan().toString()}) or write(s, df, job))
    rows = spark.createDataFrame([("2018", "a", None, 1), ("2018", "b", 2, 1)], "y string, id string, AJA int, BJA int")
    found = find_donors(month_cells(rows, "y", "id", ["A", "B"], ["JA"], lambda s, m: s + m), "y", "id")
    assert [tuple(r) for r in found.collect()] == [("2018", "a", "A", "JA", 1, "b", 2)]
    assert re.search(r" HashAggregate\(keys=\[[^\]]*around[^\]]*\], functions=\[[^\]]*min\(h", plans["donor_pools"])

"""Spells, survival, changes of shares and spending concentration, against hand-worked
values and brute force on small made-up rows."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.operators.association import association, chi_square_tail
from strataflow.operators.changes import share_changes
from strataflow.operators.design import SurveyDesign
from strataflow.operators.growth import growth_drivers
from strataflow.operators.spells import month_letters, spells
from strataflow.operators.survival import survival_curve
from strataflow.plans import estimates

MONTHS = [f"m{i}" for i in range(12)]


def year_row(person, year, codes):
    """Codes as text: 1 covered, 2 and - not covered, ? NULL."""
    return (person, year, *[{"?": None, "-": -1}.get(c, c.isdigit() and int(c)) for c in codes])


def test_spells(spark):
    rows = [
        year_row("over new year", "2018", "222222222211"), year_row("over new year", "2019", "112222222222"),
        year_row("year missing", "2018", "222222222221"), year_row("year missing", "2020", "1-2222222222"),
        year_row("null month", "2019", "1111?1112222"), year_row("null month", "2018", "222222222222"),
        year_row("all along", "2018", "1" * 12), year_row("all along", "2019", "1" * 12), year_row("all along", "2020", "1" * 12),
        year_row("never", "2019", "222222-22222"), year_row("two", "2019", "221221222222"),
    ]
    df = spark.createDataFrame(rows, "id string, year string, " + ", ".join(f"{m} int" for m in MONTHS)).repartition(4)
    found = spells(df, "id", "year", month_letters([F.col(m) for m in MONTHS]), ["2018", "2019", "2020"]).collect()
    day = lambda y, m: datetime.date(y, m, 1)
    assert {tuple(r) for r in found} == {
        ("over new year", day(2018, 11), day(2019, 2), 4, False, False),
        ("year missing", day(2018, 12), day(2018, 12), 1, False, True), ("year missing", day(2020, 1), day(2020, 1), 1, True, False),
        ("null month", day(2019, 1), day(2019, 4), 4, False, True), ("null month", day(2019, 6), day(2019, 8), 3, True, False),
        ("all along", day(2018, 1), day(2020, 12), 36, True, True),
        ("two", day(2019, 3), day(2019, 3), 1, False, False), ("two", day(2019, 6), day(2019, 6), 1, False, False),
    } and len(found) == 8


def stratified_error(scores, psus):
    """The design's error from PSU scores; lonely PSUs are centred on the mean score."""
    mean, total = sum(scores.get(p, 0.0) for p in psus) / len(psus), 0.0
    for h in {h for h, _ in psus}:
        z = [scores.get(p, 0.0) for p in psus if p[0] == h]
        m = sum(z) / len(z)
        total += (z[0] - mean) ** 2 if len(z) == 1 else len(z) / (len(z) - 1) * sum((x - m) ** 2 for x in z)
    return math.sqrt(total)


def test_share_changes(spark):
    rng = random.Random(4)
    psus = {1: 3, 2: 2, 3: 1, 4: 2, 5: 1}
    rows = []
    for i in range(500):
        h = rng.choice(list(psus))
        year = rng.choice(["2018", "2019", "2020", "2021"])
        group = rng.choice(["a", "b", None] if year != "2019" else ["a", "c"])
        rows.append((year, h, rng.randint(1, psus[h]), 0.0 if year == "2021" else rng.paretovariate(2), group, rng.random() < 0.4))
    d = SurveyDesign(spark.createDataFrame(rows, "year string, h int, j int, w double, g string, d boolean"), "h", "j", "w")
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in share_changes(d, "year", ["2018", "2019", "2020", "2021", "2022"], "g", F.col("d")).collect()}

    every = {(r[1], r[2]) for r in rows}
    members = [r for r in rows if r[5]]
    total = {y: sum(r[3] for r in members if r[0] == y) for y in ("2018", "2019", "2020")}
    wanted = {}
    for a, b in (("2018", "2019"), ("2018", "2020"), ("2019", "2020")):
        for g in {r[4] for r in members if r[0] in (a, b)}:
            share = {y: sum(r[3] for r in members if r[0] == y and r[4] == g) / total[y] for y in (a, b)}
            z = {}
            for r in members:
                if r[0] in (a, b):
                    sign = 1 if r[0] == b else -1
                    z[r[1], r[2]] = z.get((r[1], r[2]), 0.0) + sign * r[3] * ((r[4] == g) - share[r[0]]) / total[r[0]]
            wanted[a, b, g] = share[b] - share[a], stratified_error(z, every)
    assert found.keys() == wanted.keys()
    for k, (change, error) in wanted.items():
        assert found[k] == (pytest.approx(change, abs=1e-12), pytest.approx(error, rel=1e-9))
    for pair in {k[:2] for k in found}:
        assert sum(v[0] for k, v in found.items() if k[:2] == pair) == pytest.approx(0, abs=1e-12)


def product_limit(spells_, weight):
    """Survival after each month, with a factor of 1 where nothing is at risk."""
    out, s = [], 1.0
    for t in range(1, max(n for *_, n, _ in spells_) + 1):
        left = sum(weight(r) for r in spells_ if r[4] > t)
        ended = sum(weight(r) for r in spells_ if r[4] == t and not r[5])
        s *= left / (left + ended) if left + ended > 0 else 1.0
        out.append((left, ended, s))
    return out


def test_survival_curve(spark):
    """Made-up spells in four strata; one has a single PSU, and one PSU has no spells."""
    rng = random.Random(8)
    psus = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (4, 1), (4, 2)]
    rows = []
    for _ in range(60):
        h, j = rng.choice(psus[:-1])
        rows.append(("2019", h, j, rng.paretovariate(2), rng.randint(1, 9), rng.random() < 0.3))
    rows.append(("2019", 1, 1, 1.0, 12, True))
    df = spark.createDataFrame(rows, "y string, h int, j int, weight double, n_months int, open_end boolean")
    found = survival_curve(df, spark.createDataFrame([("2019", *p) for p in psus], "y string, h int, j int"), "y", "h", "j").orderBy("months").collect()
    full = product_limit(rows, lambda r: r[3])
    error = [0.0] * len(full)
    for h, j in psus:
        n = sum(p[0] == h for p in psus)
        if n > 1:
            copy = product_limit(rows, lambda r: r[3] * (0 if (r[1], r[2]) == (h, j) else n / (n - 1) if r[1] == h else 1))
            error = [e + (n - 1) / n * (c[2] - f[2]) ** 2 for e, c, f in zip(error, copy, full)]
    wanted = [(t + 1, *f, math.sqrt(e)) for t, (f, e) in enumerate(zip(full, error)) if f[0] + f[1] > 0]
    assert [tuple(r)[1:] for r in found] == [tuple(pytest.approx(v, rel=1e-9, abs=1e-12) for v in w) for w in wanted]


def design_rows(seed):
    """Made-up rows (year, stratum, PSU, weight, two codes, spending, member), lonely PSUs included."""
    rng = random.Random(seed)
    psus = {1: 3, 2: 2, 3: 1, 4: 2}
    rows = []
    for _ in range(400):
        h = rng.choice(list(psus))
        a = rng.choice([1, 1, 2, 3])
        rows.append((rng.choice(["2018", "2019"]), h, rng.randint(1, psus[h]), rng.choice([0.0, 1.0, 2.5, 7.0]), a, rng.choice([1, 2, a % 2 + 1]),
                     rng.choice([None, 0.0, 0.0, 5.0, 12.0, round(rng.expovariate(0.01), 1)]), rng.random() < 0.5))
    return rows


ROWS = "y string, h int, j int, w double, a int, b int, x double, d boolean"


def test_association(spark):
    rows = design_rows(5)
    counts = F.col("d") & (F.col("w") > 0)
    found = {r.y: tuple(r)[1:] for r in association(SurveyDesign(spark.createDataFrame(rows, ROWS), "h", "j", "w", by=("y",)), "a", "b", counts).collect()}
    for y in ("2018", "2019"):
        mine = [r for r in rows if r[0] == y and r[7] and r[3] > 0]
        total = sum(r[3] for r in mine)
        weigh = lambda test: sum(r[3] for r in mine if test(r)) / total
        apart = error = 0.0
        for a in (1, 2, 3):
            for b in (1, 2):
                p, q = weigh(lambda r: r[4] == a), weigh(lambda r: r[5] == b)
                d, z = weigh(lambda r: (r[4], r[5]) == (a, b)) - p * q, {}
                for r in mine:
                    z[r[1], r[2]] = z.get((r[1], r[2]), 0.0) + r[3] * (((r[4] == a) - p) * ((r[5] == b) - q) - d) / total
                apart += d * d / (p * q)
                error += stratified_error(z, {(r[1], r[2]) for r in rows if r[0] == y}) ** 2 / (p * q)
        chi2, correction = len(mine) * apart, len(mine) / 2 * error
        assert found[y] == (2, pytest.approx(chi2), pytest.approx(correction), pytest.approx(chi2 / correction), pytest.approx(math.exp(-chi2 / correction / 2)))


def test_chi_square_tail():
    """Values of printed tables."""
    for x, df, p in ((3.841, 1, 0.05), (5.991, 2, 0.05), (7.815, 3, 0.05), (11.345, 3, 0.01), (21.026, 12, 0.05), (0.0, 4, 1.0)):
        assert chi_square_tail(x, df) == pytest.approx(p, rel=2e-3)


def test_spending_change_by_move(spark, monkeypatch):
    """Made-up people over three years: repeated ids in other years, unknown months and amounts, no weight."""
    rng = random.Random(9)
    psus = {1: 3, 2: 2, 3: 1}
    months = [layout.month_column("PRX", m) for m in layout.MONTHS]
    rows = []
    for i in range(250):
        for year in rng.sample(["2018", "2019", "2020"], rng.randint(1, 3)):
            h = rng.choice(list(psus))
            amounts = [None if rng.random() < 0.05 else float(rng.randint(0, 900)) for _ in range(2)]
            rows.append((f"p{i}", year, h, rng.randint(1, psus[h]), rng.choice([0.0, 1.5, 4.0]), *amounts, rng.choice([1, 1, 2, 2, None]), *[2] * 11))
    schema = "DUPERSID string, meps_year string, VARSTR int, VARPSU int, PERWTYYF double, TOTEXPYY double, TOTSLFYY double, " + ", ".join(f"{m} int" for m in months)
    clean = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(estimates, "clean_table", lambda spark, folder: clean)
    found = {(r.from_year, r.move): tuple(r)[2:] for r in estimates.spending_change_by_move(spark, "").collect()}

    by_key, moves = {(r[0], r[1]): r for r in rows}, {}
    for a in rows:
        b = by_key.get((a[0], str(int(a[1]) + 1)))
        if b and None not in (*a[5:8], *b[5:8]):
            move = {(2, 1): "joined", (1, 2): "left", (1, 1): "stayed", (2, 2): "outside"}[a[7], b[7]]
            moves.setdefault((a[1], move), []).append((a, b))
    assert found.keys() == moves.keys() and len(moves) == 8
    for (year, move), pairs in moves.items():
        total, wanted = sum(a[4] for a, _ in pairs), [len(pairs)]
        for k in (5, 6):
            mean, z = sum(a[4] * (b[k] - a[k]) for a, b in pairs) / total, {}
            for a, b in pairs:
                z[a[2], a[3]] = z.get((a[2], a[3]), 0.0) + a[4] * (b[k] - a[k] - mean) / total
            wanted += [pytest.approx(mean), pytest.approx(stratified_error(z, {(r[2], r[3]) for r in rows if r[1] == year}))]
        assert found[year, move] == tuple(wanted)


def test_growth_drivers(spark):
    """Against a loop over all replicates. Some rows have no stratum, group "c" lies in one PSU
    in 2019 and nowhere else, and group "d" weighs nothing."""
    rng = random.Random(6)
    psus = {1: 3, 2: 2, 3: 1, 4: 2}
    rows = [("2019", 2, 1, 3.7, "c", True), ("2019", 2, 1, 1.1, "c", False), ("2018", 1, 1, 0.0, "d", True)]
    for _ in range(400):
        h = rng.choice([*psus, None])
        rows.append((rng.choice(["2018", "2019", "2020"]), h, h and rng.randint(1, psus[h]), rng.paretovariate(2), rng.choice(["a", "b", None]), rng.random() < 0.3))
    df = spark.createDataFrame(rows, "year string, h int, j int, w double, g string, d boolean").repartition(3)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in growth_drivers(df, "year", ["2018", "2019", "2020"], "g", F.col("d"), "w", "h", "j").collect()}

    def effects(a, b, g, out=None):
        n, e = {a: 0.0, b: 0.0}, {a: 0.0, b: 0.0}
        for year, h, j, w, group, member in rows:
            if group == g and year in n:
                if out and h == out[0]:
                    w = 0.0 if j == out[1] else w * psus[h] / (psus[h] - 1)
                n[year] += w
                e[year] += w * member
        rate = {y: e[y] / n[y] if n[y] else None for y in n}
        ra, rb = (next((r for r in (rate[x], rate[y]) if r is not None), 0.0) for x, y in ((a, b), (b, a)))
        return e[b] - e[a], (n[b] - n[a]) * (ra + rb) / 2, (rb - ra) * (n[a] + n[b]) / 2

    wanted = {}
    for a, b in (("2018", "2019"), ("2018", "2020"), ("2019", "2020")):
        for g in {r[4] for r in rows if r[0] in (a, b)}:
            full = effects(a, b, g)
            error = sum((k - 1) / k * (effects(a, b, g, (h, j))[2] - full[2]) ** 2 for h, k in psus.items() if k > 1 for j in range(1, k + 1))
            wanted[a, b, g] = (*full, math.sqrt(error))
            assert full[0] == pytest.approx(full[1] + full[2])
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values, abs=1e-9), key
    assert growth_drivers(df.limit(0), "year", ["2018", "2019"], "g", F.col("d"), "w", "h", "j").count() == 0

"""Table jobs on small made-up files, with the rows they must give written out."""

import pytest
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.operators import reshape
from strataflow.operators.dedupe import dedupe_keys
from strataflow.operators.written import new_run_dir, write_by_year
from strataflow.plans import coverage, estimates, quality, tables

TEXT, NUMBER = "string", "double"


def year_file(year, people):
    """A yearly file: every required column is 2, or what ``people`` says for one of them."""
    yy = layout.yy(year)
    names = [*layout.required_columns(year), f"TRIJA{yy}X"]
    rows = []
    for person in people:
        person = {k.replace("{yy}", yy): v for k, v in person.items()}
        assert person.keys() <= set(names)
        rows.append(tuple(person.get(n, 2.0) if n != "DUPERSID" else person[n] for n in names))
    return rows, ", ".join(f"{n} {TEXT if n == 'DUPERSID' else NUMBER}" for n in names)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five made-up yearly files of a few people, a linkage file with repeats and NULL keys,
    and a codebook whose codes are stored as int64."""
    path = str(tmp_path_factory.mktemp("survey"))
    months = {f"PRX{m}{{yy}}": 1.0 for m in layout.MONTHS[:3]}
    people = {
        "2018": [{"DUPERSID": "a", "PANEL": 1.0, "PERWT{yy}F": 10.0, "RACETHX": 1.0, **months},
                 {"DUPERSID": "b", "PANEL": None, "PERWT{yy}F": 5.0, "RACETHX": -8.0, "TOTEXP{yy}": None, "PRXJA{yy}": 1.0},
                 {"DUPERSID": "b", "PANEL": None, "PERWT{yy}F": 5.0, "RACETHX": -8.0, "TOTEXP{yy}": None, "PRXJA{yy}": 1.0, "TRIJA{yy}X": 7.0}],
        "2019": [{"DUPERSID": "a", "PANEL": 1.0, "PERWT{yy}F": 12.5, "RACETHX": None, "INSJA{yy}X": None, "PRXJA{yy}": None}],
    }
    for year in layout.DEFAULT_YEARS:
        rows, schema = year_file(year, people.get(year, [{"DUPERSID": f"only {year}"}]))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/fyc{layout.yy(year)}.parquet")
    link = [("a", 1, 101, 1), ("a", 1, 102, 2), ("b", None, 103, 1), ("c", 1, 104, 1)]
    spark.createDataFrame(link, "DUPERSID string, PANEL int, STRA9622 int, PSU9622 int").write.parquet(f"{path}/panel_linkage.parquet")
    codes = [("2018", "RACETHX", 1, "1 HISPANIC"), ("2019", "RACETHX", 1, "1 LATER WORDS"), ("2018", "RACETHX", 2, "2 NOT-HISPANIC")]
    spark.createDataFrame(codes, "meps_year string, variable string, code long, label string").write.parquet(f"{path}/codebook.parquet")
    return path


def some(df, *columns, years=("2018", "2019")):
    return sorted((tuple(r) for r in df.where(df["meps_year"].isin(*years)).select("DUPERSID", "meps_year", *columns).collect()), key=str)


def test_scan_reads_doubles_as_codes(spark, folder):
    rows = tables.scan_year_file(spark, folder).collect()
    assert [(r.DUPERSID, r.PANEL, r.PERWT20F, r.TRIJA20X) for r in rows] == [("only 2020", 2, 2.0, 2)]
    assert isinstance(rows[0].PANEL, int) and isinstance(rows[0].PERWT20F, float)


def test_year_and_pooled_weight(spark, folder):
    assert [tuple(r) for r in tables.tag_year(spark, folder).collect()] == [("only 2021", "2021")]
    assert some(tables.pooled_weight(spark, folder), "POOLWTYYF") == [("a", "2018", 2.0), ("a", "2019", 2.5), ("b", "2018", 1.0), ("b", "2018", 1.0)]


def test_joins_keep_repeats_and_match_nulls(spark, folder):
    """Two linkage rows for one person give two rows, and a NULL panel matches a NULL one."""
    assert some(tables.join_linkage(spark, folder), "PANEL", "STRA9622", "PSU9622") == [
        ("a", "2018", 1, 101, 1), ("a", "2018", 1, 102, 2), ("a", "2019", 1, 101, 1), ("a", "2019", 1, 102, 2),
        ("b", "2018", None, 103, 1), ("b", "2018", None, 103, 1)]
    assert tables.join_linkage(spark, folder).where("meps_year = '2021'").first().STRA9622 is None
    # The person who is there twice on both sides gives four rows.
    assert some(tables.join_cohort(spark, folder), "prx_mmos", "in_prx_plan") == [
        ("a", "2018", 3, True), ("a", "2019", None, None)] + [("b", "2018", 1, True)] * 4


def test_labels(spark, folder):
    assert some(tables.decode_labels(spark, folder), "RACETHX_label") == [
        ("a", "2018", "1 HISPANIC"), ("a", "2019", None), ("b", "2018", "-8"), ("b", "2018", "-8")]
    found = some(tables.describe_demographics(spark, folder), "RACETHX_DSC", "SEX_DSC")
    assert found == [("a", "2018", "Hispanic", "2"), ("a", "2019", None, "2"), ("b", "2018", "-8", "2"), ("b", "2018", "-8", "2")]


def test_months(spark, folder):
    for job, on, off in ((coverage.enrolled_flag, True, False), (coverage.unpivot_months, 1, 2)):
        rows = {(r.DUPERSID, r.meps_year, r.Source, r.Month): r.Enrolled for r in job(spark, folder).collect()}
        assert len(rows) == 96 * 6  # of seven rows, two are for one person and year
        assert [rows["a", "2018", "PRX", m] for m in layout.MONTHS] == [on] * 3 + [off] * 9
        assert rows["a", "2019", "INS", "JA"] is None and rows["a", "2019", "INS", "FE"] == off


def test_file_checks_compare_all_columns(spark, folder):
    """Two rows that differ only in a column no job keeps aren't repeats."""
    found = {r["check"]: r["n"] for r in quality.validate_year_files(spark, folder).where("meps_year = '2018'").collect()}
    assert found["rows"] == 3 and found["repeated_rows"] == 0 and found["repeated_ids"] == 1


def test_unknown_spending_adds_nothing_to_the_mean(spark, folder):
    found = estimates.mean_spending_by_cohort(spark, folder).where("meps_year = '2018' AND in_cohort").first()
    assert found["mean"] == pytest.approx(10 * 2 / 15)


def test_take_up(spark, folder):
    """Months without a known code for either count for neither."""
    found = {r.meps_year: (r.POVCAT_DSC, r.exchange_months, r.uninsured_months, r.take_up) for r in estimates.exchange_take_up(spark, folder).collect()}
    assert found["2018"] == ("2", 35.0, 145.0, pytest.approx(35 / 180))
    assert found["2019"] == ("2", 0.0, 137.5, 0.0)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_their_own_key_are_not_shuffled(spark):
    rows = spark.createDataFrame([("2018", "a", 1), ("2018", "a", 1), ("2018", "b", 2), ("2019", None, 3)], "meps_year string, DUPERSID string, x int")
    found = dedupe_keys(rows, ["meps_year", "DUPERSID"]).single
    assert {tuple(r) for r in found.collect()} == {("2018", "b", 2), ("2019", None, 3)}
    assert "hashpartitioning" not in plan(found) and "Sort" not in plan(found)


def test_flags_are_made_on_narrow_rows(spark):
    """One expression for all 120 flags of a person-year is too large to be compiled."""
    wide = spark.range(1).selectExpr("'a' AS DUPERSID", "'2018' AS meps_year", *[f"1 AS {c}" for c in layout.harmonized_monthly()])
    found = reshape.unpivot_sources(wide, ["DUPERSID", "meps_year"])
    assert found.count() == 120 and "inline" not in plan(found)


def test_wide_rows_are_not_sorted_for_their_linkage(spark, data_root):
    joins = plan(tables.pooled_rows(spark, f"{data_root}/sf0.001", ["2018"]))
    assert "ShuffledHashJoin" in joins and "SortMergeJoin" not in joins


def test_write_by_year(spark):
    setting, path = "spark.sql.maxConcurrentOutputFileWriters", new_run_dir(spark, "test_write_by_year")
    before = spark.conf.get(setting)
    rows = spark.range(60).selectExpr("id", "string(2018 + id % 3) AS meps_year").coalesce(1)
    write_by_year(rows, path)
    write_by_year(rows.where("meps_year = '2019'"), path, "overwrite", partitionOverwriteMode="dynamic")
    found = spark.read.schema(rows.schema).parquet(path)
    assert found.exceptAll(rows).count() == 0 and found.count() == 60 and spark.conf.get(setting) == before


def test_monthly_enrollment_counts_narrow_rows(spark, data_root):
    assert "inline" not in plan(coverage.monthly_enrollment_by_source(spark, f"{data_root}/sf0.001"))

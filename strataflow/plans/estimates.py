"""Design-based estimates over the clean person-year table: design summaries,
cohort totals, pooled shares, coverage totals, spending means and prevalences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.functions.coverage import cohort_flag, cohort_months, count_true, month_flag, months_enrolled
from strataflow.operators.association import association
from strataflow.operators.changes import share_changes
from strataflow.operators.design import SurveyDesign
from strataflow.operators.growth import growth_drivers
from strataflow.operators.harmonize import pooled_weight
from strataflow.operators.median import median_interval
from strataflow.operators.running import top_shares
from strataflow.plans.panel import (
    clean_table,
    describe_column,
    in_cohort,
    load_linkage,
    merged_labels,
    new_run_dir,
    write_table,
    year_design,
)


def survey_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and weight per PSU of each year's design."""
    return year_design(clean_table(spark, data_dir)).psu_summary()


def survey_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-cohort rows and weight per PSU, every PSU of the year kept."""
    return year_design(clean_table(spark, data_dir)).domain_weights(in_cohort())


def lonely_psu_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stratum's variance term for the cohort's weighted total, per year."""
    d = year_design(clean_table(spark, data_dir))
    return d.stratum_terms(d.weight_col, in_cohort())


def _race_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return describe_column(clean, merged_labels(spark, data_dir), "RACETHX", "RACETHX_DSC")


def total_enrollees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted exchange-cohort members per year and race/ethnicity group, with SE."""
    d = year_design(_race_rows(spark, data_dir))
    return d.total(d.weight_col, in_cohort(), group="RACETHX_DSC")


def total_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted exchange member months per year and race/ethnicity group, with SE."""
    d = year_design(_race_rows(spark, data_dir))
    return d.total(d.weight_col * cohort_months(), in_cohort(), group="RACETHX_DSC")


def _with_pooled_design(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Add the pooled stratum and PSU, one linkage row per person and panel; NULL without one."""
    link = load_linkage(spark, data_dir).dropDuplicates(["DUPERSID", "PANEL"])
    return rows.join(link, ["DUPERSID", "PANEL"], "left")


def pooled_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race/ethnicity shares of the exchange cohort over 2018-2022 under the pooled design.

    Person-years are linked to the cross-year file on (DUPERSID, PANEL), one linkage
    row per key; unlinked person-years are written to a report table and left out.
    The design is strata STRA9622, PSUs (STRA9622, PSU9622), weight PERWTYYF / 5.
    """
    years = layout.DEFAULT_YEARS
    linked = _with_pooled_design(spark, data_dir, _race_rows(spark, data_dir))
    report = linked.where(F.col("STRA9622").isNull()).groupBy("meps_year").agg(
        F.count(F.lit(1)).alias("unlinked_person_years"))
    report.write.mode("errorifexists").parquet(new_run_dir(spark, "pooled_proportion_unlinked"))
    kept = linked.where(F.col("STRA9622").isNotNull()).withColumn(
        "POOLWTYYF", pooled_weight("PERWTYYF", len(years)))
    d = SurveyDesign(kept, strata="STRA9622", psu="PSU9622", weight="POOLWTYYF")
    return d.proportion("RACETHX_DSC", in_cohort())


def enrollment_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each race/ethnicity share of the exchange cohort changed between any two years.

    People stay in the survey for up to three years, so two years' shares aren't
    independent. All years form one pooled design, as in :func:`pooled_proportion`,
    under which the error of a change takes their covariance into account.
    """
    linked = _with_pooled_design(spark, data_dir, _race_rows(spark, data_dir)).where(F.col("STRA9622").isNotNull())
    design = SurveyDesign(linked, strata="STRA9622", psu="PSU9622", weight="PERWTYYF")
    return share_changes(design, "meps_year", layout.DEFAULT_YEARS, "RACETHX_DSC", in_cohort())


def enrollment_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the exchange cohort grew between any two years, per poverty category: more people
    in the category, or more of them enrolled.

    The error of the latter part is a jackknife under the pooled design, which knows of
    people surveyed in both years. People without a linkage row count in the estimate and add
    nothing to its error.
    """
    rows = describe_column(clean_table(spark, data_dir), merged_labels(spark, data_dir), "POVCATYY", "POVCAT_DSC")
    linked = _with_pooled_design(spark, data_dir, rows)
    return growth_drivers(linked, "meps_year", layout.DEFAULT_YEARS, "POVCAT_DSC", in_cohort(), "PERWTYYF", "STRA9622", "PSU9622")


def exchange_take_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and poverty category, exchange months as a share of the months that people
    spent on the exchange or uninsured.

    A month on the exchange counts as such whatever its any-coverage code says. Reserved
    negative codes count as uninsured, as they do in the SLF flag.
    """
    rows = describe_column(clean_table(spark, data_dir), merged_labels(spark, data_dir), "POVCATYY", "POVCAT_DSC")
    on_exchange = [F.coalesce(month_flag("PRX", m), F.lit(False)) for m in layout.MONTHS]
    uninsured = [~x & F.coalesce(month_flag("SLF", m), F.lit(False)) for x, m in zip(on_exchange, layout.MONTHS)]
    rows = rows.select("meps_year", "VARSTR", "VARPSU", "PERWTYYF", "POVCAT_DSC", count_true(on_exchange).alias("exchange"),
                       count_true(uninsured).alias("uninsured"))
    d = year_design(rows)
    either = F.col("exchange") + F.col("uninsured")
    est = d.ratio(d.weight_col * F.col("exchange"), d.weight_col * either, either > 0, group="POVCAT_DSC")
    return est.select("meps_year", "POVCAT_DSC", F.col("num").alias("exchange_months"), (F.col("den") - F.col("num")).alias("uninsured_months"),
                      F.col("ratio").alias("take_up"), F.col("se").alias("take_up_se"))


def spending_median_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median yearly spending of the exchange cohort per year and race/ethnicity group, with
    a 95% interval and standard error under the survey design."""
    return median_interval(year_design(_race_rows(spark, data_dir)), "TOTEXPYY", "RACETHX_DSC", in_cohort())


def race_region_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, whether race/ethnicity and census region go together within the exchange
    cohort: a chi-square test corrected for the survey design."""
    counts = in_cohort() & (F.col("PERWTYYF") > 0) & (F.col("REGIONYY") > 0)
    return association(year_design(clean_table(spark, data_dir)), "RACETHX", "REGIONYY", counts)


def spending_change_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people's own spending changed from one year to the next, by whether they joined the
    exchange cohort, left it, stayed in it or stayed outside.

    People count who are in both years with known exchange months and spending. The
    earlier year's weight and design apply, with all of its PSUs.
    """
    people = clean_table(spark, data_dir).select(
        "DUPERSID", F.col("meps_year").alias("from_year"), "VARSTR", "VARPSU", "PERWTYYF", cohort_flag(1).alias("member"),
        F.col("TOTEXPYY").alias("spent"), F.col("TOTSLFYY").alias("spent_self"))
    later = people.select("DUPERSID", (F.col("from_year").cast("int") - 1).cast("string").alias("from_year"), F.col("member").alias("member_next"),
                          F.col("spent").alias("spent_next"), F.col("spent_self").alias("spent_self_next"))
    before, after = F.col("member"), F.col("member_next")
    move = (F.when(before & after, "stayed").when(before & ~after, "left").when(~before & after, "joined").when(~before & ~after, "outside"))
    rows = people.join(later, ["DUPERSID", "from_year"], "left").select(
        "from_year", "VARSTR", "VARPSU", "PERWTYYF", move.alias("move"), (F.col("spent_next") - F.col("spent")).alias("change"),
        (F.col("spent_self_next") - F.col("spent_self")).alias("change_self"))
    rows = write_table(spark, rows, "spending_changes")

    known = F.col("move").isNotNull() & F.col("change").isNotNull() & F.col("change_self").isNotNull()
    design = SurveyDesign(rows, strata="VARSTR", psu="VARPSU", weight="PERWTYYF", by=("from_year",))
    out = rows.where(known).groupBy("from_year", "move").agg(F.count(F.lit(1)).alias("n_people"))
    for change in ("change", "change_self"):
        mean = design.ratio(design.weight_col * F.col(change), design.weight_col, known, group="move")
        out = out.join(mean.select("from_year", "move", F.col("ratio").alias(f"mean_{change}"), F.col("se").alias(f"mean_{change}_se")), ["from_year", "move"])
    return out


def spending_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of the exchange cohort's health spending that falls to its highest
    spenders, who make up 1, 5, 10 or 50 percent of it by weight."""
    spent = F.col("TOTEXPYY").isNotNull() & (F.col("PERWTYYF") > 0)
    rows = clean_table(spark, data_dir).where(in_cohort() & spent).select("meps_year", "TOTEXPYY", "PERWTYYF")
    shares = top_shares(rows, "meps_year", "TOTEXPYY", "PERWTYYF", [1, 5, 10, 50])
    return shares.withColumnRenamed("share", "spending_share")


def source_enrollment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted people with at least one month of each final coverage source, per year, with SE.

    Every year has all ten sources; one that nobody holds has total and SE 0.
    """
    clean = clean_table(spark, data_dir)
    held = F.array(*[F.struct(F.lit(s).alias("Source"), (months_enrolled(s) >= 1).alias("held"))
                     for s in layout.FINAL_SOURCES])
    rows = clean.select("meps_year", "VARSTR", "VARPSU", "PERWTYYF", F.inline(held))
    d = year_design(rows)
    est = d.total(d.weight_col, F.col("held"), group="Source")
    every = clean.select("meps_year").distinct().select(
        "meps_year", F.explode(F.array(*map(F.lit, layout.FINAL_SOURCES))).alias("Source"))
    return every.join(est, ["meps_year", "Source"], "left").fillna(0.0, subset=["total", "se"])


def mean_spending_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean yearly spending of exchange-cohort members and of everyone else.

    The mean is over all people of a group; one whose spending is unknown adds nothing to it.
    """
    clean = clean_table(spark, data_dir).withColumn("in_cohort", in_cohort())
    d = year_design(clean)
    est = d.ratio(d.weight_col * F.col("TOTEXPYY"), d.weight_col, F.lit(True), group="in_cohort")
    return est.select("meps_year", "in_cohort", F.col("ratio").alias("mean"), "se")


def mean_spending_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean yearly spending of exchange-cohort members by payer, with SEs.

    Rows without a known amount for a payer are outside that payer's domain. Other
    payers exist, so the means don't add up to mean total spending.
    """
    clean = clean_table(spark, data_dir)
    paid = F.array(*[F.struct(F.lit(p).alias("payer"), F.col(f"TOT{p}YY").alias("paid")) for p in ("PRV", "MCR", "MCD", "SLF")])
    d = year_design(clean.select("meps_year", "VARSTR", "VARPSU", "PERWTYYF", in_cohort().alias("member"), F.inline(paid)))
    est = d.ratio(d.weight_col * F.col("paid"), d.weight_col, F.col("member") & F.col("paid").isNotNull(), group="payer")
    return est.select("meps_year", "payer", F.col("ratio").alias("mean"), "se")


def chronic_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of exchange-cohort adults with each diagnosed condition, per year."""
    clean = clean_table(spark, data_dir)
    conds = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("code")) for c in layout.CONDITIONS])
    rows = clean.select("meps_year", "VARSTR", "VARPSU", "PERWTYYF", cohort_flag(1).alias("__c"), F.inline(conds))
    d = year_design(rows)
    domain = F.coalesce(F.col("__c"), F.lit(False)) & F.col("code").isin(1, 2)
    est = d.ratio(F.when(F.col("code") == 1, d.weight_col).otherwise(0.0), d.weight_col, domain, group="condition")
    return est.select("meps_year", "condition", F.col("ratio").alias("pct"), F.col("se").alias("pct_se"))


def utilization_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean visits and spending by service for exchange-cohort members, per year.

    Means are over all members; one whose use or spending is unknown adds nothing to them.
    """
    clean = clean_table(spark, data_dir).where(in_cohort())
    services = F.array(*[
        F.struct(F.lit(name).alias("service"), F.col(f"{use}YY").cast("double").alias("use"),
                 F.col(f"{spend}EXPYY").alias("spend"), F.col(f"{spend}SLFYY").alias("self_paid"))
        for name, use, spend in layout.SERVICES
    ])
    rows = clean.select("meps_year", "PERWTYYF", F.inline(services))
    w = F.col("PERWTYYF")
    agg = rows.groupBy("meps_year", "service").agg(
        F.sum(w).alias("__w"), F.sum(w * F.col("use")).alias("__u"), F.sum(w * F.col("spend")).alias("__s"),
        F.sum(w * F.col("self_paid")).alias("__slf"))
    return agg.select(
        "meps_year", "service",
        F.try_divide("__u", "__w").alias("mean_use"),
        F.try_divide("__s", "__w").alias("mean_spend"),
        F.when(F.col("__s") != 0, F.try_divide("__slf", "__s")).alias("share_paid_self"),
    )


def year_to_year_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among exchange-cohort members of a year also present the next year, how many stay."""
    clean = clean_table(spark, data_dir)
    this = clean.where(in_cohort()).select(
        "DUPERSID", "meps_year", "PERWTYYF",
        (F.col("meps_year").cast("int") + 1).cast("string").alias("__next"))
    nxt = clean.select("DUPERSID", F.col("meps_year").alias("__next"), in_cohort().alias("__stay"))
    both = this.join(nxt, ["DUPERSID", "__next"])
    w = F.col("PERWTYYF")
    out = both.groupBy("meps_year").agg(
        F.count(F.lit(1)).alias("n_both"), F.count_if("__stay").alias("n_stay"),
        F.sum(w).alias("weight_both"), F.sum(F.when(F.col("__stay"), w).otherwise(0.0)).alias("weight_stay"))
    return out.withColumn("retention", F.try_divide("weight_stay", "weight_both"))

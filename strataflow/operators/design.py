"""Design-based estimation for a stratified cluster sample (PSUs drawn with replacement).

A :class:`SurveyDesign` names the strata, PSU and weight columns of a row-level
DataFrame and an optional ``by`` key (the year): each ``by`` value is its own
design. PSU numbers are local to their stratum, so a PSU is (stratum, psu).

Estimates are Taylor-linearized (Woodruff 1971; Binder 1983). For a ratio
R = Y / X with PSU totals y_j and x_j, the PSU score is z_j = (y_j - R x_j) / X;
a total uses z_j = y_j. A stratum with n_h > 1 PSUs adds
n_h/(n_h-1) * sum_j (z_j - mean_h z)^2; a stratum with one PSU (a lonely PSU) adds
(z_j - mean z)^2, centred on the mean score of all PSUs of the design. Every PSU
of the full design counts, with score 0 when it has no domain row: a domain is a
row predicate, never a filter of the design.

Scaling: the only row-level work is one partial-and-final aggregation of rows to
PSU cells (by, group, stratum, psu). Everything after that runs on cells, and it
never builds the PSU x group grid: the per-stratum sums of squares are expanded
algebraically into group-level sums over the cells that exist plus
design-level constants (sum over strata of x_j^2 terms), joined on keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.operators.written import write_table

H, J, W = "__h", "__j", "__w"


def at_least_zero(variance: Column) -> Column:
    """The variance without what rounding took below zero; NULL stays NULL."""
    return F.when(variance < 0, 0.0).otherwise(variance)


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class SurveyDesign:
    data: DataFrame
    strata: str
    psu: str
    weight: str
    by: tuple[str, ...] = field(default_factory=tuple)

    # ------------------------------------------------------------------ rows
    def rows(self) -> DataFrame:
        """Rows with checked design columns __h, __j, __w (a NULL one fails the job)."""
        bad = F.col(self.strata).isNull() | F.col(self.psu).isNull() | F.col(self.weight).isNull()
        err = F.raise_error(F.lit(f"NULL in design columns {self.strata}, {self.psu} or {self.weight}"))
        return self.data.select(
            "*",
            F.when(bad, err).otherwise(F.col(self.strata)).cast(self.data.schema[self.strata].dataType).alias(H),
            F.col(self.psu).alias(J),
            F.when(bad, err).otherwise(F.col(self.weight)).cast("double").alias(W),
        )

    # ------------------------------------------------------------------ design tables
    def psu_summary(self) -> DataFrame:
        """One row per PSU of the full design: n_rows (zero weights included) and weight."""
        b = list(self.by)
        return (
            self.rows()
            .groupBy(*b, H, J)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(W).alias("weight"))
            .select(*b, F.col(H).alias(self.strata), F.col(J).alias(self.psu), "n_rows", "weight")
        )

    def _psus(self) -> DataFrame:
        return self.rows().select(*self.by, H, J).distinct()

    def _strata(self, psus: DataFrame | None = None) -> DataFrame:
        """(by, __h, __n): PSUs per stratum of the full design (from ``psus`` when given)."""
        psus = psus if psus is not None else self._psus()
        return psus.groupBy(*self.by, H).agg(F.count(F.lit(1)).alias("__n"))

    def _design_consts(self, strata: DataFrame) -> DataFrame:
        """(by, __npsu, __nlonely): PSUs and lonely strata per design."""
        return strata.groupBy(*self.by).agg(
            F.sum("__n").alias("__npsu"), F.count_if(F.col("__n") == 1).alias("__nlonely")
        )

    def domain_weights(self, domain: Column) -> DataFrame:
        """Domain rows and weight per PSU, keeping every PSU of the full design (0 when empty)."""
        b = list(self.by)
        d = F.coalesce(domain, F.lit(False))
        return (
            self.rows()
            .groupBy(*b, H, J)
            .agg(F.count_if(d).alias("domain_rows"), F.sum(F.when(d, F.col(W)).otherwise(0.0)).alias("domain_weight"))
            .select(*b, F.col(H).alias(self.strata), F.col(J).alias(self.psu), "domain_rows", "domain_weight")
        )

    # ------------------------------------------------------------------ cells
    def _cells_and_psus(self, keys: list[tuple[str, Column]], y: Column, x: Column | None,
                        where: Column) -> tuple[DataFrame, DataFrame]:
        """Domain cells and the PSU list of the full design from one pass over the rows.

        Cells sum y (and x) per (by, keys, stratum, psu); ``keys`` are (output name,
        expression) pairs.

        Rows are aggregated once to (by, in-domain flag, keys, stratum, psu); rows
        outside the domain keep NULL keys and only mark their PSU as present. The
        cells are the in-domain part; the PSUs (by, __h, __j) are the distinct PSUs
        of all of them. The aggregate is written out, so that no later step of an
        estimate, and there are several, reads the rows again.
        """
        r = self.rows()
        d = F.coalesce(where, F.lit(False)).alias("__in")
        key_cols = [F.when(F.col("__in"), k).alias(f"__k{i}") for i, (_, k) in enumerate(keys)]
        aggs = [F.sum(F.when(F.col("__in"), y)).alias("__y")]
        if x is not None:
            aggs.append(F.sum(F.when(F.col("__in"), x)).alias("__x"))
        tagged = r.select("*", d)
        all_cells = tagged.groupBy(*self.by, "__in", *key_cols, H, J).agg(*aggs)
        all_cells = write_table(self.data.sparkSession, all_cells, "psu_cells")
        out_keys = [F.col(f"__k{i}").alias(name) for i, (name, _) in enumerate(keys)]
        sums = ["__y", "__x"] if x is not None else ["__y"]
        cells = all_cells.where(F.col("__in")).select(*self.by, *out_keys, H, J, *sums)
        psus = all_cells.select(*self.by, H, J).distinct()
        return cells, psus

    def cells(self, keys: list[tuple[str, Column]], value: Column, domain: Column) -> tuple[DataFrame, DataFrame]:
        """Sums of ``value`` over the domain's rows per key and PSU (by, keys, __h, __j, __y), and
        the PSUs per stratum of the full design, for errors of estimates that are built from
        several sums: see :func:`linearized_total`."""
        cells, psus = self._cells_and_psus(keys, value, None, domain)
        return cells, self._strata(psus)

    # ------------------------------------------------------------------ estimators
    def proportion(self, group: str | Column, domain: Column, name: str | None = None) -> DataFrame:
        """Share of each group within the domain: (by, group, pct, pct_se).

        One row per design and group with a domain row; a NULL group is a group.
        Both are NULL when the domain weight is 0.
        """
        g = _as_col(group)
        gname = name or (group if isinstance(group, str) else "group")
        y_cells, psus = self._cells_and_psus([(gname, g)], F.col(W), None, domain)
        x_cells = y_cells.groupBy(*self.by, H, J).agg(F.sum("__y").alias("__x"))
        est = linearized_ratio(y_cells, x_cells, list(self.by), [gname], self._strata(psus), list(self.by))
        return est.select(*self.by, gname, F.col("__R").alias("pct"), F.sqrt("__var").alias("pct_se"))

    def ratio(self, numerator: Column, denominator: Column, domain: Column, group: str | Column | None = None,
              name: str | None = None) -> DataFrame:
        """Ratio of domain sums sum(numerator)/sum(denominator) per group, each group its own
        denominator: (by, [group], ratio, se, num, den)."""
        keys = []
        gname = None
        if group is not None:
            gname = name or (group if isinstance(group, str) else "group")
            keys = [(gname, _as_col(group))]
        cells, psus = self._cells_and_psus(keys, numerator, denominator, domain)
        kn = [gname] if gname else []
        y_cells = cells.select(*self.by, *kn, H, J, "__y")
        x_cells = cells.select(*self.by, *kn, H, J, "__x")
        est = linearized_ratio(y_cells, x_cells, list(self.by) + kn, [], self._strata(psus), list(self.by))
        return est.select(*self.by, *kn, F.col("__R").alias("ratio"), F.sqrt("__var").alias("se"),
                          F.col("__Y").alias("num"), F.col("__X").alias("den"))

    def total(self, value: Column, domain: Column, group: str | Column | None = None,
              name: str | None = None) -> DataFrame:
        """Weighted total of ``value`` over domain rows per group: (by, [group], total, se).

        ``value`` is the per-row contribution already multiplied by the weight
        (use :attr:`weight_col` for counts of people).
        """
        keys = []
        gname = None
        if group is not None:
            gname = name or (group if isinstance(group, str) else "group")
            keys = [(gname, _as_col(group))]
        y_cells, psus = self._cells_and_psus(keys, value, None, domain)
        kn = [gname] if gname else []
        est = linearized_total(y_cells, list(self.by) + kn, self._strata(psus), list(self.by))
        return est.select(*self.by, *kn, F.col("__Y").alias("total"), F.sqrt("__var").alias("se"))

    @property
    def weight_col(self) -> Column:
        """The checked weight column, for use inside estimator value expressions."""
        return F.col(W)

    def stratum_terms(self, value: Column, domain: Column) -> DataFrame:
        """Variance contribution of each stratum to a domain total: (by, strata, n_psu, term).

        A stratum with n > 1 PSUs adds n/(n-1) times the squared deviations of its
        PSU totals from their mean; a lonely PSU the squared deviation from the mean
        PSU total of the design. Strata without domain rows are listed too.
        """
        b = list(self.by)
        cells, all_psus = self._cells_and_psus([], value, None, domain)
        psus = all_psus.join(cells.select(*b, H, J, "__y"), b + [H, J], "left").fillna(0.0, subset=["__y"])
        strata = self._strata(all_psus)
        consts = _join(self._design_consts(strata), psus.groupBy(*b).agg(F.sum("__y").alias("__Yall")), b)
        per = psus.groupBy(*b, H).agg(
            F.count(F.lit(1)).alias("__n"), F.sum("__y").alias("__s"), F.sum(F.col("__y") ** 2).alias("__ss")
        )
        per = _join(per, consts, b)
        mean_all = F.try_divide(F.coalesce(F.col("__Yall"), F.lit(0.0)), F.col("__npsu"))
        n = F.col("__n")
        term = F.when(
            n > 1, n / (n - 1) * (F.col("__ss") - F.col("__s") ** 2 / n)
        ).otherwise((F.col("__s") - mean_all) ** 2)
        return per.select(*b, F.col(H).alias(self.strata), n.cast("bigint").alias("n_psu"), term.alias("term"))


# ---------------------------------------------------------------------- variance cores
def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on keys; with no keys the right side is a one-row design total."""
    return left.join(right, keys) if keys else left.crossJoin(right)


def _stratum_info(strata: DataFrame, design_keys: list[str]) -> DataFrame:
    n = F.col("__n")
    return strata.select(
        *design_keys, H, n,
        F.when(n > 1, n / (n - 1)).otherwise(F.lit(0.0)).alias("__f"),
        (n == 1).alias("__lonely"),
    )


def linearized_ratio(y_cells: DataFrame, x_cells: DataFrame, den_keys: list[str], extra_keys: list[str],
                     strata: DataFrame, design_keys: list[str]) -> DataFrame:
    """Ratio estimate and linearized variance from sparse PSU cells.

    ``y_cells``: (den_keys, extra_keys, __h, __j, __y) numerator PSU totals;
    ``x_cells``: (den_keys, __h, __j, __x) denominator PSU totals. ``strata`` gives
    (design_keys, __h, __n). Returns (den_keys, extra_keys, __Y, __X, __R, __var).
    """
    est_keys = den_keys + extra_keys
    info = _stratum_info(strata, design_keys)
    consts = strata.groupBy(*design_keys).agg(
        F.sum("__n").alias("__npsu"), F.count_if(F.col("__n") == 1).alias("__nlonely")
    )
    f = F.col("__f")
    n = F.col("__n")
    # Denominator side, per (den_keys, stratum) then per den_keys.
    xs = x_cells.groupBy(*den_keys, H).agg(F.sum("__x").alias("__Sx"), F.sum(F.col("__x") ** 2).alias("__Sxx"))
    xs = xs.join(info, design_keys + [H])
    den = xs.groupBy(*den_keys).agg(
        F.sum("__Sx").alias("__X"),
        F.sum(f * (F.col("__Sxx") - F.col("__Sx") ** 2 / n)).alias("__K"),
        F.sum(F.when(F.col("__lonely"), F.col("__Sx")).otherwise(0.0)).alias("__XLx"),
        F.sum(F.when(F.col("__lonely"), F.col("__Sxx")).otherwise(0.0)).alias("__XLxx"),
    )
    # Numerator side: PSU cells with their PSU's denominator total.
    yx = y_cells.join(x_cells, den_keys + [H, J], "left").fillna(0.0, subset=["__x"])
    ys = yx.groupBy(*est_keys, H).agg(
        F.sum("__y").alias("__Sy"),
        F.sum(F.col("__y") ** 2).alias("__Syy"),
        F.sum(F.col("__y") * F.col("__x")).alias("__Syx"),
    )
    ys = ys.join(xs.select(*den_keys, H, "__Sx"), den_keys + [H], "left").fillna(0.0, subset=["__Sx"])
    ys = ys.join(info, design_keys + [H])
    lon = F.col("__lonely")
    num = ys.groupBy(*est_keys).agg(
        F.sum("__Sy").alias("__Y"),
        F.sum(f * (F.col("__Syy") - F.col("__Sy") ** 2 / n)).alias("__P1"),
        F.sum(f * (F.col("__Syx") - F.col("__Sy") * F.col("__Sx") / n)).alias("__P2"),
        F.sum(F.when(lon, F.col("__Syy")).otherwise(0.0)).alias("__Q1"),
        F.sum(F.when(lon, F.col("__Syx")).otherwise(0.0)).alias("__Q2"),
        F.sum(F.when(lon, F.col("__Sy")).otherwise(0.0)).alias("__Qy"),
    )
    est = _join(_join(num, den, den_keys), consts, design_keys)
    R = F.try_divide(F.col("__Y"), F.col("__X"))
    est = est.withColumn("__R", R)
    R = F.col("__R")
    c = (F.col("__Y") - R * F.col("__X")) / F.col("__npsu")
    nonlonely = F.col("__P1") - 2 * R * F.col("__P2") + R * R * F.col("__K")
    lonely = (
        F.col("__Q1") - 2 * R * F.col("__Q2") + R * R * F.col("__XLxx")
        - 2 * c * (F.col("__Qy") - R * F.col("__XLx")) + F.col("__nlonely") * c * c
    )
    var = at_least_zero(F.try_divide(nonlonely + lonely, F.col("__X") ** 2))
    return est.select(*est_keys, "__Y", "__X", "__R", var.alias("__var"))


def linearized_total(y_cells: DataFrame, est_keys: list[str], strata: DataFrame,
                     design_keys: list[str]) -> DataFrame:
    """Total estimate and variance from sparse PSU cells (est_keys, __h, __j, __y).

    Returns (est_keys, __Y, __var); lonely strata are centred on the mean PSU total
    of the design (PSUs without cells count as 0).
    """
    info = _stratum_info(strata, design_keys)
    consts = strata.groupBy(*design_keys).agg(
        F.sum("__n").alias("__npsu"), F.count_if(F.col("__n") == 1).alias("__nlonely")
    )
    f, n, lon = F.col("__f"), F.col("__n"), F.col("__lonely")
    ys = y_cells.groupBy(*est_keys, H).agg(F.sum("__y").alias("__Sy"), F.sum(F.col("__y") ** 2).alias("__Syy"))
    ys = ys.join(info, design_keys + [H])
    num = ys.groupBy(*est_keys).agg(
        F.sum("__Sy").alias("__Y"),
        F.sum(f * (F.col("__Syy") - F.col("__Sy") ** 2 / n)).alias("__P1"),
        F.sum(F.when(lon, F.col("__Syy")).otherwise(0.0)).alias("__Q1"),
        F.sum(F.when(lon, F.col("__Sy")).otherwise(0.0)).alias("__Qy"),
    )
    num = _join(num, consts, design_keys)
    c = F.col("__Y") / F.col("__npsu")
    var = F.col("__P1") + F.col("__Q1") - 2 * c * F.col("__Qy") + F.col("__nlonely") * c * c
    return num.select(*est_keys, "__Y", at_least_zero(var).alias("__var"))

-- Weighted people with at least one month of each final source per year, with linearized SEs.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH d18 AS (SELECT DISTINCT * EXCLUDE (TRIJA18X, PRXZZ18) FROM fyc18),
c18 AS (SELECT * FROM d18 WHERE DUPERSID IN (SELECT DUPERSID FROM d18 GROUP BY DUPERSID HAVING count(*) = 1)),
d19 AS (SELECT DISTINCT * EXCLUDE (TRIJA19X, PRXZZ19) FROM fyc19),
c19 AS (SELECT * FROM d19 WHERE DUPERSID IN (SELECT DUPERSID FROM d19 GROUP BY DUPERSID HAVING count(*) = 1)),
d20 AS (SELECT DISTINCT * EXCLUDE (TRIJA20X, PRXZZ20) FROM fyc20),
c20 AS (SELECT * FROM d20 WHERE DUPERSID IN (SELECT DUPERSID FROM d20 GROUP BY DUPERSID HAVING count(*) = 1)),
d21 AS (SELECT DISTINCT * EXCLUDE (TRIJA21X, PRXZZ21) FROM fyc21),
c21 AS (SELECT * FROM d21 WHERE DUPERSID IN (SELECT DUPERSID FROM d21 GROUP BY DUPERSID HAVING count(*) = 1)),
d22 AS (SELECT DISTINCT * EXCLUDE (TRIJA22X, PRXZZ22) FROM fyc22),
c22 AS (SELECT * FROM d22 WHERE DUPERSID IN (SELECT DUPERSID FROM d22 GROUP BY DUPERSID HAVING count(*) = 1)),
s18 AS (SELECT '2018' AS meps_year, DUPERSID, CAST(PERWT18F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)18X?$') AS INTEGER) FROM c18),
u18 AS (FROM s18 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s19 AS (SELECT '2019' AS meps_year, DUPERSID, CAST(PERWT19F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)19X?$') AS INTEGER) FROM c19),
u19 AS (FROM s19 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s20 AS (SELECT '2020' AS meps_year, DUPERSID, CAST(PERWT20F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)20X?$') AS INTEGER) FROM c20),
u20 AS (FROM s20 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s21 AS (SELECT '2021' AS meps_year, DUPERSID, CAST(PERWT21F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)21X?$') AS INTEGER) FROM c21),
u21 AS (FROM s21 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s22 AS (SELECT '2022' AS meps_year, DUPERSID, CAST(PERWT22F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)22X?$') AS INTEGER) FROM c22),
u22 AS (FROM s22 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
m AS (
  SELECT meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX, substr(col, 1, 3) AS src, substr(col, 4, 2) AS mon, code FROM u18
  UNION ALL
  SELECT meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX, substr(col, 1, 3) AS src, substr(col, 4, 2) AS mon, code FROM u19
  UNION ALL
  SELECT meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX, substr(col, 1, 3) AS src, substr(col, 4, 2) AS mon, code FROM u20
  UNION ALL
  SELECT meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX, substr(col, 1, 3) AS src, substr(col, 4, 2) AS mon, code FROM u21
  UNION ALL
  SELECT meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX, substr(col, 1, 3) AS src, substr(col, 4, 2) AS mon, code FROM u22
),
pm AS (
  SELECT meps_year, DUPERSID, any_value(w) AS w, any_value(VARSTR) AS VARSTR, any_value(VARPSU) AS VARPSU, mon,
         bool_or(code = 1) FILTER (WHERE src = 'PRI') AS PRI, bool_or(code = 1) FILTER (WHERE src = 'PEG') AS PEG,
         bool_or(code = 1) FILTER (WHERE src = 'PNG') AS PNG, bool_or(code = 1) FILTER (WHERE src = 'POG') AS POG,
         bool_or(code = 1) FILTER (WHERE src = 'PRX') AS PRX, bool_or(code = 1) FILTER (WHERE src = 'MCR') AS MCR,
         bool_or(code = 1) FILTER (WHERE src = 'MCD') AS MCD, bool_or(code = 1) FILTER (WHERE src = 'INS') AS INS
  FROM m GROUP BY meps_year, DUPERSID, mon
),
fin AS (
  SELECT meps_year, DUPERSID, w, VARSTR, VARPSU, mon, Source, Enrolled FROM (
    SELECT *, PRI AS PRV, INS AS TOT, (NOT MCR) AND (NOT PRI) AND (NOT MCD) AND INS AS OTH, NOT INS AS SLF FROM pm
  ) UNPIVOT INCLUDE NULLS (Enrolled FOR Source IN (PRV, PEG, PNG, POG, PRX, MCR, MCD, OTH, TOT, SLF))
),
ex AS (
  SELECT meps_year, DUPERSID, Source, any_value(w) AS w, any_value(VARSTR) AS h, any_value(VARPSU) AS j,
         CASE WHEN count(Enrolled) = 12 THEN sum(CAST(Enrolled AS INTEGER)) END AS Expos
  FROM fin GROUP BY meps_year, DUPERSID, Source
),
psu AS (SELECT DISTINCT meps_year, h, j FROM ex),
nh AS (SELECT meps_year, h, count(*) AS n FROM psu GROUP BY meps_year, h),
src AS (SELECT DISTINCT Source FROM ex),
cell AS (SELECT meps_year, Source, h, j, sum(w) FILTER (WHERE COALESCE(Expos >= 1, false)) AS y FROM ex GROUP BY meps_year, Source, h, j),
grid AS (
  SELECT p.meps_year, s.Source, p.h, p.j, COALESCE(c.y, 0) AS z
  FROM psu p CROSS JOIN src s LEFT JOIN cell c ON c.meps_year = p.meps_year AND c.Source = s.Source AND c.h = p.h AND c.j = p.j
),
zs AS (
  SELECT grid.*, nh.n, avg(z) OVER (PARTITION BY grid.meps_year, Source, grid.h) AS zh, avg(z) OVER (PARTITION BY grid.meps_year, Source) AS za
  FROM grid JOIN nh ON nh.meps_year = grid.meps_year AND nh.h = grid.h
)
SELECT meps_year, Source, CAST(sum(z) AS DOUBLE) AS total,
       CAST(sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1.0) * (z - zh) * (z - zh) ELSE (z - za) * (z - za) END)) AS DOUBLE) AS se
FROM zs GROUP BY meps_year, Source

-- Weighted share of exchange-cohort adults with each diagnosed condition, per year, with linearized SEs.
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
p AS (
  SELECT '2018' AS meps_year, DUPERSID, CAST(PERWT18F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS h, CAST(VARPSU AS INTEGER) AS j, (CAST(PRXJA18 = 1 AS INTEGER) + CAST(PRXFE18 = 1 AS INTEGER) + CAST(PRXMA18 = 1 AS INTEGER) + CAST(PRXAP18 = 1 AS INTEGER) + CAST(PRXMY18 = 1 AS INTEGER) + CAST(PRXJU18 = 1 AS INTEGER) + CAST(PRXJL18 = 1 AS INTEGER) + CAST(PRXAU18 = 1 AS INTEGER) + CAST(PRXSE18 = 1 AS INTEGER) + CAST(PRXOC18 = 1 AS INTEGER) + CAST(PRXNO18 = 1 AS INTEGER) + CAST(PRXDE18 = 1 AS INTEGER)) AS prx_mmos, CAST(DIABDX_M18 AS DOUBLE) AS DIABDX_M18, CAST(ASTHDX AS DOUBLE) AS ASTHDX, CAST(CANCERDX AS DOUBLE) AS CANCERDX, CAST(EMPHDX AS DOUBLE) AS EMPHDX FROM c18
  UNION ALL
  SELECT '2019' AS meps_year, DUPERSID, CAST(PERWT19F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS h, CAST(VARPSU AS INTEGER) AS j, (CAST(PRXJA19 = 1 AS INTEGER) + CAST(PRXFE19 = 1 AS INTEGER) + CAST(PRXMA19 = 1 AS INTEGER) + CAST(PRXAP19 = 1 AS INTEGER) + CAST(PRXMY19 = 1 AS INTEGER) + CAST(PRXJU19 = 1 AS INTEGER) + CAST(PRXJL19 = 1 AS INTEGER) + CAST(PRXAU19 = 1 AS INTEGER) + CAST(PRXSE19 = 1 AS INTEGER) + CAST(PRXOC19 = 1 AS INTEGER) + CAST(PRXNO19 = 1 AS INTEGER) + CAST(PRXDE19 = 1 AS INTEGER)) AS prx_mmos, CAST(DIABDX_M18 AS DOUBLE) AS DIABDX_M18, CAST(ASTHDX AS DOUBLE) AS ASTHDX, CAST(CANCERDX AS DOUBLE) AS CANCERDX, CAST(EMPHDX AS DOUBLE) AS EMPHDX FROM c19
  UNION ALL
  SELECT '2020' AS meps_year, DUPERSID, CAST(PERWT20F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS h, CAST(VARPSU AS INTEGER) AS j, (CAST(PRXJA20 = 1 AS INTEGER) + CAST(PRXFE20 = 1 AS INTEGER) + CAST(PRXMA20 = 1 AS INTEGER) + CAST(PRXAP20 = 1 AS INTEGER) + CAST(PRXMY20 = 1 AS INTEGER) + CAST(PRXJU20 = 1 AS INTEGER) + CAST(PRXJL20 = 1 AS INTEGER) + CAST(PRXAU20 = 1 AS INTEGER) + CAST(PRXSE20 = 1 AS INTEGER) + CAST(PRXOC20 = 1 AS INTEGER) + CAST(PRXNO20 = 1 AS INTEGER) + CAST(PRXDE20 = 1 AS INTEGER)) AS prx_mmos, CAST(DIABDX_M18 AS DOUBLE) AS DIABDX_M18, CAST(ASTHDX AS DOUBLE) AS ASTHDX, CAST(CANCERDX AS DOUBLE) AS CANCERDX, CAST(EMPHDX AS DOUBLE) AS EMPHDX FROM c20
  UNION ALL
  SELECT '2021' AS meps_year, DUPERSID, CAST(PERWT21F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS h, CAST(VARPSU AS INTEGER) AS j, (CAST(PRXJA21 = 1 AS INTEGER) + CAST(PRXFE21 = 1 AS INTEGER) + CAST(PRXMA21 = 1 AS INTEGER) + CAST(PRXAP21 = 1 AS INTEGER) + CAST(PRXMY21 = 1 AS INTEGER) + CAST(PRXJU21 = 1 AS INTEGER) + CAST(PRXJL21 = 1 AS INTEGER) + CAST(PRXAU21 = 1 AS INTEGER) + CAST(PRXSE21 = 1 AS INTEGER) + CAST(PRXOC21 = 1 AS INTEGER) + CAST(PRXNO21 = 1 AS INTEGER) + CAST(PRXDE21 = 1 AS INTEGER)) AS prx_mmos, CAST(DIABDX_M18 AS DOUBLE) AS DIABDX_M18, CAST(ASTHDX AS DOUBLE) AS ASTHDX, CAST(CANCERDX AS DOUBLE) AS CANCERDX, CAST(EMPHDX AS DOUBLE) AS EMPHDX FROM c21
  UNION ALL
  SELECT '2022' AS meps_year, DUPERSID, CAST(PERWT22F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS h, CAST(VARPSU AS INTEGER) AS j, (CAST(PRXJA22 = 1 AS INTEGER) + CAST(PRXFE22 = 1 AS INTEGER) + CAST(PRXMA22 = 1 AS INTEGER) + CAST(PRXAP22 = 1 AS INTEGER) + CAST(PRXMY22 = 1 AS INTEGER) + CAST(PRXJU22 = 1 AS INTEGER) + CAST(PRXJL22 = 1 AS INTEGER) + CAST(PRXAU22 = 1 AS INTEGER) + CAST(PRXSE22 = 1 AS INTEGER) + CAST(PRXOC22 = 1 AS INTEGER) + CAST(PRXNO22 = 1 AS INTEGER) + CAST(PRXDE22 = 1 AS INTEGER)) AS prx_mmos, CAST(DIABDX_M18 AS DOUBLE) AS DIABDX_M18, CAST(ASTHDX AS DOUBLE) AS ASTHDX, CAST(CANCERDX AS DOUBLE) AS CANCERDX, CAST(EMPHDX AS DOUBLE) AS EMPHDX FROM c22
),
cells AS (
  SELECT meps_year, 'DIABDX_M18' AS g, h, j, sum(w * CAST(DIABDX_M18 = 1 AS INTEGER)) AS y, sum(w) AS x FROM p WHERE prx_mmos >= 1 AND DIABDX_M18 IN (1, 2) GROUP BY meps_year, h, j
  UNION ALL
  SELECT meps_year, 'ASTHDX' AS g, h, j, sum(w * CAST(ASTHDX = 1 AS INTEGER)) AS y, sum(w) AS x FROM p WHERE prx_mmos >= 1 AND ASTHDX IN (1, 2) GROUP BY meps_year, h, j
  UNION ALL
  SELECT meps_year, 'CANCERDX' AS g, h, j, sum(w * CAST(CANCERDX = 1 AS INTEGER)) AS y, sum(w) AS x FROM p WHERE prx_mmos >= 1 AND CANCERDX IN (1, 2) GROUP BY meps_year, h, j
  UNION ALL
  SELECT meps_year, 'EMPHDX' AS g, h, j, sum(w * CAST(EMPHDX = 1 AS INTEGER)) AS y, sum(w) AS x FROM p WHERE prx_mmos >= 1 AND EMPHDX IN (1, 2) GROUP BY meps_year, h, j
),
psu AS (SELECT DISTINCT meps_year, h, j FROM p),
nh AS (SELECT meps_year, h, count(*) AS n FROM psu GROUP BY meps_year, h),
gs AS (SELECT meps_year, g, sum(y) AS ty, sum(x) AS tx FROM cells GROUP BY meps_year, g),
grid AS (
  SELECT psu.meps_year, gs.g, psu.h, psu.j, COALESCE(c.y, 0) AS y, COALESCE(c.x, 0) AS x, gs.ty, gs.tx
  FROM psu JOIN gs ON gs.meps_year = psu.meps_year
  LEFT JOIN cells c ON c.meps_year = psu.meps_year AND c.g IS NOT DISTINCT FROM gs.g AND c.h = psu.h AND c.j = psu.j
),
z AS (SELECT grid.*, (y - ty / tx * x) / tx AS z FROM grid),
zs AS (
  SELECT z.*, nh.n, avg(z) OVER (PARTITION BY z.meps_year, g, z.h) AS zh, avg(z) OVER (PARTITION BY z.meps_year, g) AS za
  FROM z JOIN nh ON nh.meps_year = z.meps_year AND nh.h = z.h
),
est AS (
  SELECT meps_year, g, any_value(ty / tx) AS r,
         sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1.0) * (z - zh) * (z - zh) ELSE (z - za) * (z - za) END)) AS se
  FROM zs GROUP BY meps_year, g
)
SELECT meps_year, g AS condition, CAST(r AS DOUBLE) AS pct, CAST(se AS DOUBLE) AS pct_se FROM est

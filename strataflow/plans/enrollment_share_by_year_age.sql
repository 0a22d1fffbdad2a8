-- Nine-band age shares of the exchange cohort per year with linearized SEs, by the dense PSU x group grid.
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
clean AS (
  SELECT '2018' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT18F AS DOUBLE) AS w, CAST(AGE18X AS INTEGER) AS AGE, (CAST(PRXJA18 = 1 AS INTEGER) + CAST(PRXFE18 = 1 AS INTEGER) + CAST(PRXMA18 = 1 AS INTEGER) + CAST(PRXAP18 = 1 AS INTEGER) + CAST(PRXMY18 = 1 AS INTEGER) + CAST(PRXJU18 = 1 AS INTEGER) + CAST(PRXJL18 = 1 AS INTEGER) + CAST(PRXAU18 = 1 AS INTEGER) + CAST(PRXSE18 = 1 AS INTEGER) + CAST(PRXOC18 = 1 AS INTEGER) + CAST(PRXNO18 = 1 AS INTEGER) + CAST(PRXDE18 = 1 AS INTEGER)) AS prx_mmos FROM c18
  UNION ALL
  SELECT '2019' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT19F AS DOUBLE) AS w, CAST(AGE19X AS INTEGER) AS AGE, (CAST(PRXJA19 = 1 AS INTEGER) + CAST(PRXFE19 = 1 AS INTEGER) + CAST(PRXMA19 = 1 AS INTEGER) + CAST(PRXAP19 = 1 AS INTEGER) + CAST(PRXMY19 = 1 AS INTEGER) + CAST(PRXJU19 = 1 AS INTEGER) + CAST(PRXJL19 = 1 AS INTEGER) + CAST(PRXAU19 = 1 AS INTEGER) + CAST(PRXSE19 = 1 AS INTEGER) + CAST(PRXOC19 = 1 AS INTEGER) + CAST(PRXNO19 = 1 AS INTEGER) + CAST(PRXDE19 = 1 AS INTEGER)) AS prx_mmos FROM c19
  UNION ALL
  SELECT '2020' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT20F AS DOUBLE) AS w, CAST(AGE20X AS INTEGER) AS AGE, (CAST(PRXJA20 = 1 AS INTEGER) + CAST(PRXFE20 = 1 AS INTEGER) + CAST(PRXMA20 = 1 AS INTEGER) + CAST(PRXAP20 = 1 AS INTEGER) + CAST(PRXMY20 = 1 AS INTEGER) + CAST(PRXJU20 = 1 AS INTEGER) + CAST(PRXJL20 = 1 AS INTEGER) + CAST(PRXAU20 = 1 AS INTEGER) + CAST(PRXSE20 = 1 AS INTEGER) + CAST(PRXOC20 = 1 AS INTEGER) + CAST(PRXNO20 = 1 AS INTEGER) + CAST(PRXDE20 = 1 AS INTEGER)) AS prx_mmos FROM c20
  UNION ALL
  SELECT '2021' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT21F AS DOUBLE) AS w, CAST(AGE21X AS INTEGER) AS AGE, (CAST(PRXJA21 = 1 AS INTEGER) + CAST(PRXFE21 = 1 AS INTEGER) + CAST(PRXMA21 = 1 AS INTEGER) + CAST(PRXAP21 = 1 AS INTEGER) + CAST(PRXMY21 = 1 AS INTEGER) + CAST(PRXJU21 = 1 AS INTEGER) + CAST(PRXJL21 = 1 AS INTEGER) + CAST(PRXAU21 = 1 AS INTEGER) + CAST(PRXSE21 = 1 AS INTEGER) + CAST(PRXOC21 = 1 AS INTEGER) + CAST(PRXNO21 = 1 AS INTEGER) + CAST(PRXDE21 = 1 AS INTEGER)) AS prx_mmos FROM c21
  UNION ALL
  SELECT '2022' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT22F AS DOUBLE) AS w, CAST(AGE22X AS INTEGER) AS AGE, (CAST(PRXJA22 = 1 AS INTEGER) + CAST(PRXFE22 = 1 AS INTEGER) + CAST(PRXMA22 = 1 AS INTEGER) + CAST(PRXAP22 = 1 AS INTEGER) + CAST(PRXMY22 = 1 AS INTEGER) + CAST(PRXJU22 = 1 AS INTEGER) + CAST(PRXJL22 = 1 AS INTEGER) + CAST(PRXAU22 = 1 AS INTEGER) + CAST(PRXSE22 = 1 AS INTEGER) + CAST(PRXOC22 = 1 AS INTEGER) + CAST(PRXNO22 = 1 AS INTEGER) + CAST(PRXDE22 = 1 AS INTEGER)) AS prx_mmos FROM c22
),
rows AS (
  SELECT c.meps_year, c.VARSTR AS h, c.VARPSU AS j, c.w,
         CASE WHEN c.AGE < 5 THEN 'Under 5' WHEN c.AGE < 18 THEN '5 - 17' WHEN c.AGE < 30 THEN '18 - 29'
              WHEN c.AGE < 40 THEN '30 - 39' WHEN c.AGE < 50 THEN '40 - 49' WHEN c.AGE < 60 THEN '50 - 59'
              WHEN c.AGE < 70 THEN '60 - 69' WHEN c.AGE < 80 THEN '70 - 79' WHEN c.AGE IS NOT NULL THEN '80 and over'
              ELSE 'N/A' END AS grp,
         COALESCE(c.prx_mmos >= 1, false) AS dom
  FROM clean c
),
psu AS (SELECT DISTINCT meps_year, h, j FROM rows),
nh AS (SELECT meps_year, h, count(*) AS n FROM psu GROUP BY meps_year, h),
grp AS (SELECT DISTINCT meps_year, grp FROM rows WHERE dom),
tot AS (SELECT meps_year, sum(w) AS X FROM rows WHERE dom GROUP BY meps_year),
gy AS (SELECT meps_year, grp, sum(w) AS Y FROM rows WHERE dom GROUP BY meps_year, grp),
xc AS (SELECT meps_year, h, j, sum(w) AS x FROM rows WHERE dom GROUP BY meps_year, h, j),
yc AS (SELECT meps_year, grp, h, j, sum(w) AS y FROM rows WHERE dom GROUP BY meps_year, grp, h, j),
grid AS (
  SELECT p.meps_year, g.grp, p.h, p.j, COALESCE(yc.y, 0) AS y, COALESCE(xc.x, 0) AS x
  FROM psu p JOIN grp g ON g.meps_year = p.meps_year
  LEFT JOIN yc ON yc.meps_year = p.meps_year AND yc.grp = g.grp AND yc.h = p.h AND yc.j = p.j
  LEFT JOIN xc ON xc.meps_year = p.meps_year AND xc.h = p.h AND xc.j = p.j
),
z AS (
  SELECT grid.meps_year, grid.grp, grid.h, gy.Y / tot.X AS p, (grid.y - gy.Y / tot.X * grid.x) / tot.X AS z
  FROM grid JOIN gy ON gy.meps_year = grid.meps_year AND gy.grp = grid.grp JOIN tot ON tot.meps_year = grid.meps_year
),
zs AS (
  SELECT z.*, nh.n, avg(z) OVER (PARTITION BY z.meps_year, z.grp, z.h) AS zh, avg(z) OVER (PARTITION BY z.meps_year, z.grp) AS za
  FROM z JOIN nh ON nh.meps_year = z.meps_year AND nh.h = z.h
)
SELECT meps_year, grp AS AGE_GRP_9, CAST(any_value(p) AS DOUBLE) AS pct,
       CAST(sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1.0) * (z - zh) * (z - zh) ELSE (z - za) * (z - za) END)) AS DOUBLE) AS pct_se
FROM zs GROUP BY meps_year, grp

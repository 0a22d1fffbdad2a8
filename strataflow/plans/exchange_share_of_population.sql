-- Per year, the share of all weight in the exchange cohort with its linearized SE.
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
  SELECT '2018' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT18F AS DOUBLE) AS w, CAST(RACETHX AS INTEGER) AS RACETHX, (CAST(PRXJA18 = 1 AS INTEGER) + CAST(PRXFE18 = 1 AS INTEGER) + CAST(PRXMA18 = 1 AS INTEGER) + CAST(PRXAP18 = 1 AS INTEGER) + CAST(PRXMY18 = 1 AS INTEGER) + CAST(PRXJU18 = 1 AS INTEGER) + CAST(PRXJL18 = 1 AS INTEGER) + CAST(PRXAU18 = 1 AS INTEGER) + CAST(PRXSE18 = 1 AS INTEGER) + CAST(PRXOC18 = 1 AS INTEGER) + CAST(PRXNO18 = 1 AS INTEGER) + CAST(PRXDE18 = 1 AS INTEGER)) AS prx_mmos FROM c18
  UNION ALL
  SELECT '2019' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT19F AS DOUBLE) AS w, CAST(RACETHX AS INTEGER) AS RACETHX, (CAST(PRXJA19 = 1 AS INTEGER) + CAST(PRXFE19 = 1 AS INTEGER) + CAST(PRXMA19 = 1 AS INTEGER) + CAST(PRXAP19 = 1 AS INTEGER) + CAST(PRXMY19 = 1 AS INTEGER) + CAST(PRXJU19 = 1 AS INTEGER) + CAST(PRXJL19 = 1 AS INTEGER) + CAST(PRXAU19 = 1 AS INTEGER) + CAST(PRXSE19 = 1 AS INTEGER) + CAST(PRXOC19 = 1 AS INTEGER) + CAST(PRXNO19 = 1 AS INTEGER) + CAST(PRXDE19 = 1 AS INTEGER)) AS prx_mmos FROM c19
  UNION ALL
  SELECT '2020' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT20F AS DOUBLE) AS w, CAST(RACETHX AS INTEGER) AS RACETHX, (CAST(PRXJA20 = 1 AS INTEGER) + CAST(PRXFE20 = 1 AS INTEGER) + CAST(PRXMA20 = 1 AS INTEGER) + CAST(PRXAP20 = 1 AS INTEGER) + CAST(PRXMY20 = 1 AS INTEGER) + CAST(PRXJU20 = 1 AS INTEGER) + CAST(PRXJL20 = 1 AS INTEGER) + CAST(PRXAU20 = 1 AS INTEGER) + CAST(PRXSE20 = 1 AS INTEGER) + CAST(PRXOC20 = 1 AS INTEGER) + CAST(PRXNO20 = 1 AS INTEGER) + CAST(PRXDE20 = 1 AS INTEGER)) AS prx_mmos FROM c20
  UNION ALL
  SELECT '2021' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT21F AS DOUBLE) AS w, CAST(RACETHX AS INTEGER) AS RACETHX, (CAST(PRXJA21 = 1 AS INTEGER) + CAST(PRXFE21 = 1 AS INTEGER) + CAST(PRXMA21 = 1 AS INTEGER) + CAST(PRXAP21 = 1 AS INTEGER) + CAST(PRXMY21 = 1 AS INTEGER) + CAST(PRXJU21 = 1 AS INTEGER) + CAST(PRXJL21 = 1 AS INTEGER) + CAST(PRXAU21 = 1 AS INTEGER) + CAST(PRXSE21 = 1 AS INTEGER) + CAST(PRXOC21 = 1 AS INTEGER) + CAST(PRXNO21 = 1 AS INTEGER) + CAST(PRXDE21 = 1 AS INTEGER)) AS prx_mmos FROM c21
  UNION ALL
  SELECT '2022' AS meps_year, DUPERSID, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT22F AS DOUBLE) AS w, CAST(RACETHX AS INTEGER) AS RACETHX, (CAST(PRXJA22 = 1 AS INTEGER) + CAST(PRXFE22 = 1 AS INTEGER) + CAST(PRXMA22 = 1 AS INTEGER) + CAST(PRXAP22 = 1 AS INTEGER) + CAST(PRXMY22 = 1 AS INTEGER) + CAST(PRXJU22 = 1 AS INTEGER) + CAST(PRXJL22 = 1 AS INTEGER) + CAST(PRXAU22 = 1 AS INTEGER) + CAST(PRXSE22 = 1 AS INTEGER) + CAST(PRXOC22 = 1 AS INTEGER) + CAST(PRXNO22 = 1 AS INTEGER) + CAST(PRXDE22 = 1 AS INTEGER)) AS prx_mmos FROM c22
),
psu AS (
  SELECT meps_year, VARSTR AS h, VARPSU AS j, sum(w) AS x,
         sum(CASE WHEN COALESCE(prx_mmos >= 1, false) THEN w ELSE 0 END) AS y
  FROM clean GROUP BY meps_year, VARSTR, VARPSU
),
tot AS (SELECT meps_year, sum(y) / sum(x) AS r, sum(x) AS X FROM psu GROUP BY meps_year),
z AS (SELECT psu.meps_year, psu.h, tot.r, (psu.y - tot.r * psu.x) / tot.X AS z FROM psu JOIN tot ON tot.meps_year = psu.meps_year),
s AS (SELECT z.*, count(*) OVER (PARTITION BY meps_year, h) AS n, avg(z) OVER (PARTITION BY meps_year, h) AS zh,
             avg(z) OVER (PARTITION BY meps_year) AS za FROM z)
SELECT meps_year, CAST(any_value(r) AS DOUBLE) AS share,
       CAST(sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1.0) * (z - zh) * (z - zh) ELSE (z - za) * (z - za) END)) AS DOUBLE) AS share_se
FROM s GROUP BY meps_year

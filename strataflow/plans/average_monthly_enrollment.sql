-- Average weighted number of people on an exchange plan in a month, per year.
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
s18 AS (SELECT '2018' AS meps_year, DUPERSID, CAST(PERWT18F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRX)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)18X?$') AS INTEGER) FROM c18),
u18 AS (FROM s18 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s19 AS (SELECT '2019' AS meps_year, DUPERSID, CAST(PERWT19F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRX)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)19X?$') AS INTEGER) FROM c19),
u19 AS (FROM s19 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s20 AS (SELECT '2020' AS meps_year, DUPERSID, CAST(PERWT20F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRX)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)20X?$') AS INTEGER) FROM c20),
u20 AS (FROM s20 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s21 AS (SELECT '2021' AS meps_year, DUPERSID, CAST(PERWT21F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRX)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)21X?$') AS INTEGER) FROM c21),
u21 AS (FROM s21 UNPIVOT INCLUDE NULLS (code FOR col IN (COLUMNS(* EXCLUDE (meps_year, DUPERSID, w, VARSTR, VARPSU, RACETHX))))),
s22 AS (SELECT '2022' AS meps_year, DUPERSID, CAST(PERWT22F AS DOUBLE) AS w, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(RACETHX AS INTEGER) AS RACETHX, CAST(COLUMNS('^(PRX)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)22X?$') AS INTEGER) FROM c22),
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
py AS (SELECT meps_year, DUPERSID, any_value(w) AS w, count(*) FILTER (WHERE code = 1) AS k FROM m GROUP BY meps_year, DUPERSID)
SELECT meps_year, CAST(sum(w * k) AS DOUBLE) AS member_months, CAST(sum(w * k) / 12.0 AS DOUBLE) AS avg_monthly
FROM py GROUP BY meps_year

-- The clean person-year table: exact repeats once, person-years with several different rows left out.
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
c22 AS (SELECT * FROM d22 WHERE DUPERSID IN (SELECT DUPERSID FROM d22 GROUP BY DUPERSID HAVING count(*) = 1))
SELECT '2018' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT18F AS DOUBLE) AS PERWTYYF, CAST(TOTEXP18 AS DOUBLE) AS TOTEXPYY, CAST(INSCOV18 AS INTEGER) AS INSCOVYY, CAST(AGE18X AS INTEGER) AS AGEYYX, CAST(DIABDX_M18 AS INTEGER) AS DIABDX_M18, CAST(PRXJA18 AS INTEGER) AS PRXJAYY, CAST(INSJA18X AS INTEGER) AS INSJAYY FROM c18
UNION ALL
SELECT '2019' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT19F AS DOUBLE) AS PERWTYYF, CAST(TOTEXP19 AS DOUBLE) AS TOTEXPYY, CAST(INSCOV19 AS INTEGER) AS INSCOVYY, CAST(AGE19X AS INTEGER) AS AGEYYX, CAST(DIABDX_M18 AS INTEGER) AS DIABDX_M18, CAST(PRXJA19 AS INTEGER) AS PRXJAYY, CAST(INSJA19X AS INTEGER) AS INSJAYY FROM c19
UNION ALL
SELECT '2020' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT20F AS DOUBLE) AS PERWTYYF, CAST(TOTEXP20 AS DOUBLE) AS TOTEXPYY, CAST(INSCOV20 AS INTEGER) AS INSCOVYY, CAST(AGE20X AS INTEGER) AS AGEYYX, CAST(DIABDX_M18 AS INTEGER) AS DIABDX_M18, CAST(PRXJA20 AS INTEGER) AS PRXJAYY, CAST(INSJA20X AS INTEGER) AS INSJAYY FROM c20
UNION ALL
SELECT '2021' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT21F AS DOUBLE) AS PERWTYYF, CAST(TOTEXP21 AS DOUBLE) AS TOTEXPYY, CAST(INSCOV21 AS INTEGER) AS INSCOVYY, CAST(AGE21X AS INTEGER) AS AGEYYX, CAST(DIABDX_M18 AS INTEGER) AS DIABDX_M18, CAST(PRXJA21 AS INTEGER) AS PRXJAYY, CAST(INSJA21X AS INTEGER) AS INSJAYY FROM c21
UNION ALL
SELECT '2022' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL, CAST(VARSTR AS INTEGER) AS VARSTR, CAST(VARPSU AS INTEGER) AS VARPSU, CAST(PERWT22F AS DOUBLE) AS PERWTYYF, CAST(TOTEXP22 AS DOUBLE) AS TOTEXPYY, CAST(INSCOV22 AS INTEGER) AS INSCOVYY, CAST(AGE22X AS INTEGER) AS AGEYYX, CAST(DIABDX_M18 AS INTEGER) AS DIABDX_M18, CAST(PRXJA22 AS INTEGER) AS PRXJAYY, CAST(INSJA22X AS INTEGER) AS INSJAYY FROM c22

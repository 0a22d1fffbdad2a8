-- Rows per year, harmonized column and reserved negative code, over all stacked rows.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH r18 AS (SELECT '2018' AS meps_year, CAST(COLUMNS(lambda c: c <> 'DUPERSID' AND NOT regexp_matches(c, '^(TOT|OBV|OPT|ERT|IPT|RX|DVT)(EXP|PRV|MCR|MCD|SLF)[0-9][0-9]$|^PERWT|^POVLEV') AND NOT regexp_matches(c, '^(TRIJA|PRXZZ)')) AS INTEGER) FROM fyc18),
l18 AS (SELECT meps_year, CASE WHEN col = 'DIABDX_M18' THEN col WHEN regexp_matches(col, '^INS(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)18X$') THEN substr(col, 1, 5) || 'YY' ELSE regexp_replace(col, '18', 'YY') END AS column_name, code FROM (FROM r18 UNPIVOT (code FOR col IN (COLUMNS(* EXCLUDE (meps_year)))))),
r19 AS (SELECT '2019' AS meps_year, CAST(COLUMNS(lambda c: c <> 'DUPERSID' AND NOT regexp_matches(c, '^(TOT|OBV|OPT|ERT|IPT|RX|DVT)(EXP|PRV|MCR|MCD|SLF)[0-9][0-9]$|^PERWT|^POVLEV') AND NOT regexp_matches(c, '^(TRIJA|PRXZZ)')) AS INTEGER) FROM fyc19),
l19 AS (SELECT meps_year, CASE WHEN col = 'DIABDX_M18' THEN col WHEN regexp_matches(col, '^INS(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)19X$') THEN substr(col, 1, 5) || 'YY' ELSE regexp_replace(col, '19', 'YY') END AS column_name, code FROM (FROM r19 UNPIVOT (code FOR col IN (COLUMNS(* EXCLUDE (meps_year)))))),
r20 AS (SELECT '2020' AS meps_year, CAST(COLUMNS(lambda c: c <> 'DUPERSID' AND NOT regexp_matches(c, '^(TOT|OBV|OPT|ERT|IPT|RX|DVT)(EXP|PRV|MCR|MCD|SLF)[0-9][0-9]$|^PERWT|^POVLEV') AND NOT regexp_matches(c, '^(TRIJA|PRXZZ)')) AS INTEGER) FROM fyc20),
l20 AS (SELECT meps_year, CASE WHEN col = 'DIABDX_M18' THEN col WHEN regexp_matches(col, '^INS(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)20X$') THEN substr(col, 1, 5) || 'YY' ELSE regexp_replace(col, '20', 'YY') END AS column_name, code FROM (FROM r20 UNPIVOT (code FOR col IN (COLUMNS(* EXCLUDE (meps_year)))))),
r21 AS (SELECT '2021' AS meps_year, CAST(COLUMNS(lambda c: c <> 'DUPERSID' AND NOT regexp_matches(c, '^(TOT|OBV|OPT|ERT|IPT|RX|DVT)(EXP|PRV|MCR|MCD|SLF)[0-9][0-9]$|^PERWT|^POVLEV') AND NOT regexp_matches(c, '^(TRIJA|PRXZZ)')) AS INTEGER) FROM fyc21),
l21 AS (SELECT meps_year, CASE WHEN col = 'DIABDX_M18' THEN col WHEN regexp_matches(col, '^INS(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)21X$') THEN substr(col, 1, 5) || 'YY' ELSE regexp_replace(col, '21', 'YY') END AS column_name, code FROM (FROM r21 UNPIVOT (code FOR col IN (COLUMNS(* EXCLUDE (meps_year)))))),
r22 AS (SELECT '2022' AS meps_year, CAST(COLUMNS(lambda c: c <> 'DUPERSID' AND NOT regexp_matches(c, '^(TOT|OBV|OPT|ERT|IPT|RX|DVT)(EXP|PRV|MCR|MCD|SLF)[0-9][0-9]$|^PERWT|^POVLEV') AND NOT regexp_matches(c, '^(TRIJA|PRXZZ)')) AS INTEGER) FROM fyc22),
l22 AS (SELECT meps_year, CASE WHEN col = 'DIABDX_M18' THEN col WHEN regexp_matches(col, '^INS(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)22X$') THEN substr(col, 1, 5) || 'YY' ELSE regexp_replace(col, '22', 'YY') END AS column_name, code FROM (FROM r22 UNPIVOT (code FOR col IN (COLUMNS(* EXCLUDE (meps_year)))))),
allc AS (
  SELECT * FROM l18
  UNION ALL
  SELECT * FROM l19
  UNION ALL
  SELECT * FROM l20
  UNION ALL
  SELECT * FROM l21
  UNION ALL
  SELECT * FROM l22
)
SELECT meps_year, column_name, code, CAST(count(*) AS BIGINT) AS n FROM allc WHERE code < 0 GROUP BY ALL

-- Stacked rows per year by how they match the linkage file on (DUPERSID, PANEL).
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH rows AS (
  SELECT '2018' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL FROM fyc18
  UNION ALL
  SELECT '2019' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL FROM fyc19
  UNION ALL
  SELECT '2020' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL FROM fyc20
  UNION ALL
  SELECT '2021' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL FROM fyc21
  UNION ALL
  SELECT '2022' AS meps_year, DUPERSID, CAST(PANEL AS INTEGER) AS PANEL FROM fyc22
),
k AS (SELECT DUPERSID, PANEL, count(*) AS k FROM panel_linkage GROUP BY DUPERSID, PANEL),
ids AS (SELECT DISTINCT DUPERSID FROM panel_linkage)
SELECT r.meps_year, CASE WHEN k.k = 1 THEN 'matched_once' WHEN k.k > 1 THEN 'matched_many' WHEN ids.DUPERSID IS NOT NULL THEN 'panel_mismatch' ELSE 'unmatched' END AS status, CAST(count(*) AS BIGINT) AS n
FROM rows r LEFT JOIN k ON k.DUPERSID = r.DUPERSID AND k.PANEL = r.PANEL LEFT JOIN ids ON ids.DUPERSID = r.DUPERSID
GROUP BY ALL

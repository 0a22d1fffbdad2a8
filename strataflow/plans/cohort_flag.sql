-- Exchange months and cohort flag of every stacked row, repeats kept, with the default minimum of one month.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH p AS (
  SELECT DUPERSID, '2018' AS meps_year, (CAST(CAST(PRXJA18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE18 AS INTEGER) = 1 AS INTEGER)) AS prx_mmos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, (CAST(CAST(PRXJA19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE19 AS INTEGER) = 1 AS INTEGER)) AS prx_mmos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, (CAST(CAST(PRXJA20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE20 AS INTEGER) = 1 AS INTEGER)) AS prx_mmos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, (CAST(CAST(PRXJA21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE21 AS INTEGER) = 1 AS INTEGER)) AS prx_mmos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, (CAST(CAST(PRXJA22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE22 AS INTEGER) = 1 AS INTEGER)) AS prx_mmos FROM fyc22
)
SELECT DUPERSID, meps_year, CAST(prx_mmos AS INTEGER) AS prx_mmos, prx_mmos >= 1 AS in_prx_plan FROM p

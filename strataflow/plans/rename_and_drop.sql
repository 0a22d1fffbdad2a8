-- Private months as PRV, any-coverage months as TOT and exchange months as prx_mmos per stacked row.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH p AS (
  SELECT DUPERSID, '2018' AS meps_year, CAST((CAST(CAST(PRIJA18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIFE18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMA18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAP18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMY18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJU18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJL18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAU18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRISE18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIOC18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRINO18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIDE18 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS PRV, CAST((CAST(CAST(INSJA18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSFE18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMA18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAP18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMY18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJU18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJL18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAU18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSSE18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSOC18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSNO18X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSDE18X AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS TOT, CAST((CAST(CAST(PRXJA18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO18 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE18 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS prx_mmos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, CAST((CAST(CAST(PRIJA19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIFE19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMA19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAP19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMY19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJU19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJL19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAU19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRISE19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIOC19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRINO19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIDE19 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS PRV, CAST((CAST(CAST(INSJA19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSFE19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMA19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAP19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMY19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJU19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJL19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAU19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSSE19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSOC19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSNO19X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSDE19X AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS TOT, CAST((CAST(CAST(PRXJA19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO19 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE19 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS prx_mmos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, CAST((CAST(CAST(PRIJA20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIFE20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMA20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAP20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMY20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJU20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJL20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAU20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRISE20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIOC20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRINO20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIDE20 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS PRV, CAST((CAST(CAST(INSJA20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSFE20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMA20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAP20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMY20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJU20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJL20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAU20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSSE20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSOC20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSNO20X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSDE20X AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS TOT, CAST((CAST(CAST(PRXJA20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO20 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE20 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS prx_mmos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, CAST((CAST(CAST(PRIJA21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIFE21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMA21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAP21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMY21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJU21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJL21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAU21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRISE21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIOC21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRINO21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIDE21 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS PRV, CAST((CAST(CAST(INSJA21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSFE21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMA21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAP21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMY21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJU21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJL21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAU21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSSE21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSOC21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSNO21X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSDE21X AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS TOT, CAST((CAST(CAST(PRXJA21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO21 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE21 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS prx_mmos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, CAST((CAST(CAST(PRIJA22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIFE22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMA22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAP22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIMY22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJU22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIJL22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIAU22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRISE22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIOC22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRINO22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRIDE22 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS PRV, CAST((CAST(CAST(INSJA22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSFE22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMA22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAP22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSMY22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJU22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSJL22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSAU22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSSE22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSOC22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSNO22X AS INTEGER) = 1 AS INTEGER) + CAST(CAST(INSDE22X AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS TOT, CAST((CAST(CAST(PRXJA22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXFE22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMA22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAP22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXMY22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJU22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXJL22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXAU22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXSE22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXOC22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXNO22 AS INTEGER) = 1 AS INTEGER) + CAST(CAST(PRXDE22 AS INTEGER) = 1 AS INTEGER)) AS INTEGER) AS prx_mmos FROM fyc22
)
SELECT * FROM p

-- Months of coverage per stacked row (repeats kept) and each of the ten final sources.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH p AS (
  SELECT DUPERSID, '2018' AS meps_year, 'PRV' AS Source, CAST(CAST((CAST(PRIJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRISE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIOC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRINO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'PEG' AS Source, CAST(CAST((CAST(PEGJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGSE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGOC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGNO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'PNG' AS Source, CAST(CAST((CAST(PNGJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGSE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGOC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGNO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'POG' AS Source, CAST(CAST((CAST(POGJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGSE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGOC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGNO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'PRX' AS Source, CAST(CAST((CAST(PRXJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXSE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXOC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXNO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'MCR' AS Source, CAST(CAST((CAST(MCRJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRSE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCROC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRNO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'MCD' AS Source, CAST(CAST((CAST(MCDJA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDFE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMA18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAP18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMY18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJL18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAU18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDSE18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDOC18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDNO18 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDDE18 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'OTH' AS Source, CAST(CAST(((NOT (CAST(MCRJA18 AS INTEGER) = 1)) AND (NOT (CAST(PRIJA18 AS INTEGER) = 1)) AND (NOT (CAST(MCDJA18 AS INTEGER) = 1)) AND (CAST(INSJA18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRFE18 AS INTEGER) = 1)) AND (NOT (CAST(PRIFE18 AS INTEGER) = 1)) AND (NOT (CAST(MCDFE18 AS INTEGER) = 1)) AND (CAST(INSFE18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMA18 AS INTEGER) = 1)) AND (NOT (CAST(PRIMA18 AS INTEGER) = 1)) AND (NOT (CAST(MCDMA18 AS INTEGER) = 1)) AND (CAST(INSMA18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAP18 AS INTEGER) = 1)) AND (NOT (CAST(PRIAP18 AS INTEGER) = 1)) AND (NOT (CAST(MCDAP18 AS INTEGER) = 1)) AND (CAST(INSAP18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMY18 AS INTEGER) = 1)) AND (NOT (CAST(PRIMY18 AS INTEGER) = 1)) AND (NOT (CAST(MCDMY18 AS INTEGER) = 1)) AND (CAST(INSMY18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJU18 AS INTEGER) = 1)) AND (NOT (CAST(PRIJU18 AS INTEGER) = 1)) AND (NOT (CAST(MCDJU18 AS INTEGER) = 1)) AND (CAST(INSJU18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJL18 AS INTEGER) = 1)) AND (NOT (CAST(PRIJL18 AS INTEGER) = 1)) AND (NOT (CAST(MCDJL18 AS INTEGER) = 1)) AND (CAST(INSJL18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAU18 AS INTEGER) = 1)) AND (NOT (CAST(PRIAU18 AS INTEGER) = 1)) AND (NOT (CAST(MCDAU18 AS INTEGER) = 1)) AND (CAST(INSAU18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRSE18 AS INTEGER) = 1)) AND (NOT (CAST(PRISE18 AS INTEGER) = 1)) AND (NOT (CAST(MCDSE18 AS INTEGER) = 1)) AND (CAST(INSSE18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCROC18 AS INTEGER) = 1)) AND (NOT (CAST(PRIOC18 AS INTEGER) = 1)) AND (NOT (CAST(MCDOC18 AS INTEGER) = 1)) AND (CAST(INSOC18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRNO18 AS INTEGER) = 1)) AND (NOT (CAST(PRINO18 AS INTEGER) = 1)) AND (NOT (CAST(MCDNO18 AS INTEGER) = 1)) AND (CAST(INSNO18X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRDE18 AS INTEGER) = 1)) AND (NOT (CAST(PRIDE18 AS INTEGER) = 1)) AND (NOT (CAST(MCDDE18 AS INTEGER) = 1)) AND (CAST(INSDE18X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'TOT' AS Source, CAST(CAST((CAST(INSJA18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSFE18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMA18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAP18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMY18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJU18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJL18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAU18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSSE18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSOC18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSNO18X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSDE18X AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2018' AS meps_year, 'SLF' AS Source, CAST(CAST((NOT (CAST(INSJA18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSFE18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMA18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAP18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMY18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJU18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJL18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAU18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSSE18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSOC18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSNO18X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSDE18X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc18
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'PRV' AS Source, CAST(CAST((CAST(PRIJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRISE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIOC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRINO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'PEG' AS Source, CAST(CAST((CAST(PEGJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGSE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGOC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGNO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'PNG' AS Source, CAST(CAST((CAST(PNGJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGSE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGOC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGNO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'POG' AS Source, CAST(CAST((CAST(POGJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGSE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGOC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGNO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'PRX' AS Source, CAST(CAST((CAST(PRXJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXSE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXOC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXNO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'MCR' AS Source, CAST(CAST((CAST(MCRJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRSE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCROC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRNO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'MCD' AS Source, CAST(CAST((CAST(MCDJA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDFE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMA19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAP19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMY19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJL19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAU19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDSE19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDOC19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDNO19 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDDE19 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'OTH' AS Source, CAST(CAST(((NOT (CAST(MCRJA19 AS INTEGER) = 1)) AND (NOT (CAST(PRIJA19 AS INTEGER) = 1)) AND (NOT (CAST(MCDJA19 AS INTEGER) = 1)) AND (CAST(INSJA19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRFE19 AS INTEGER) = 1)) AND (NOT (CAST(PRIFE19 AS INTEGER) = 1)) AND (NOT (CAST(MCDFE19 AS INTEGER) = 1)) AND (CAST(INSFE19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMA19 AS INTEGER) = 1)) AND (NOT (CAST(PRIMA19 AS INTEGER) = 1)) AND (NOT (CAST(MCDMA19 AS INTEGER) = 1)) AND (CAST(INSMA19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAP19 AS INTEGER) = 1)) AND (NOT (CAST(PRIAP19 AS INTEGER) = 1)) AND (NOT (CAST(MCDAP19 AS INTEGER) = 1)) AND (CAST(INSAP19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMY19 AS INTEGER) = 1)) AND (NOT (CAST(PRIMY19 AS INTEGER) = 1)) AND (NOT (CAST(MCDMY19 AS INTEGER) = 1)) AND (CAST(INSMY19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJU19 AS INTEGER) = 1)) AND (NOT (CAST(PRIJU19 AS INTEGER) = 1)) AND (NOT (CAST(MCDJU19 AS INTEGER) = 1)) AND (CAST(INSJU19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJL19 AS INTEGER) = 1)) AND (NOT (CAST(PRIJL19 AS INTEGER) = 1)) AND (NOT (CAST(MCDJL19 AS INTEGER) = 1)) AND (CAST(INSJL19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAU19 AS INTEGER) = 1)) AND (NOT (CAST(PRIAU19 AS INTEGER) = 1)) AND (NOT (CAST(MCDAU19 AS INTEGER) = 1)) AND (CAST(INSAU19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRSE19 AS INTEGER) = 1)) AND (NOT (CAST(PRISE19 AS INTEGER) = 1)) AND (NOT (CAST(MCDSE19 AS INTEGER) = 1)) AND (CAST(INSSE19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCROC19 AS INTEGER) = 1)) AND (NOT (CAST(PRIOC19 AS INTEGER) = 1)) AND (NOT (CAST(MCDOC19 AS INTEGER) = 1)) AND (CAST(INSOC19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRNO19 AS INTEGER) = 1)) AND (NOT (CAST(PRINO19 AS INTEGER) = 1)) AND (NOT (CAST(MCDNO19 AS INTEGER) = 1)) AND (CAST(INSNO19X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRDE19 AS INTEGER) = 1)) AND (NOT (CAST(PRIDE19 AS INTEGER) = 1)) AND (NOT (CAST(MCDDE19 AS INTEGER) = 1)) AND (CAST(INSDE19X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'TOT' AS Source, CAST(CAST((CAST(INSJA19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSFE19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMA19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAP19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMY19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJU19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJL19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAU19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSSE19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSOC19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSNO19X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSDE19X AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2019' AS meps_year, 'SLF' AS Source, CAST(CAST((NOT (CAST(INSJA19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSFE19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMA19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAP19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMY19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJU19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJL19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAU19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSSE19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSOC19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSNO19X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSDE19X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc19
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'PRV' AS Source, CAST(CAST((CAST(PRIJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRISE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIOC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRINO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'PEG' AS Source, CAST(CAST((CAST(PEGJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGSE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGOC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGNO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'PNG' AS Source, CAST(CAST((CAST(PNGJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGSE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGOC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGNO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'POG' AS Source, CAST(CAST((CAST(POGJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGSE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGOC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGNO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'PRX' AS Source, CAST(CAST((CAST(PRXJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXSE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXOC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXNO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'MCR' AS Source, CAST(CAST((CAST(MCRJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRSE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCROC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRNO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'MCD' AS Source, CAST(CAST((CAST(MCDJA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDFE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMA20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAP20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMY20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJL20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAU20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDSE20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDOC20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDNO20 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDDE20 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'OTH' AS Source, CAST(CAST(((NOT (CAST(MCRJA20 AS INTEGER) = 1)) AND (NOT (CAST(PRIJA20 AS INTEGER) = 1)) AND (NOT (CAST(MCDJA20 AS INTEGER) = 1)) AND (CAST(INSJA20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRFE20 AS INTEGER) = 1)) AND (NOT (CAST(PRIFE20 AS INTEGER) = 1)) AND (NOT (CAST(MCDFE20 AS INTEGER) = 1)) AND (CAST(INSFE20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMA20 AS INTEGER) = 1)) AND (NOT (CAST(PRIMA20 AS INTEGER) = 1)) AND (NOT (CAST(MCDMA20 AS INTEGER) = 1)) AND (CAST(INSMA20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAP20 AS INTEGER) = 1)) AND (NOT (CAST(PRIAP20 AS INTEGER) = 1)) AND (NOT (CAST(MCDAP20 AS INTEGER) = 1)) AND (CAST(INSAP20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMY20 AS INTEGER) = 1)) AND (NOT (CAST(PRIMY20 AS INTEGER) = 1)) AND (NOT (CAST(MCDMY20 AS INTEGER) = 1)) AND (CAST(INSMY20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJU20 AS INTEGER) = 1)) AND (NOT (CAST(PRIJU20 AS INTEGER) = 1)) AND (NOT (CAST(MCDJU20 AS INTEGER) = 1)) AND (CAST(INSJU20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJL20 AS INTEGER) = 1)) AND (NOT (CAST(PRIJL20 AS INTEGER) = 1)) AND (NOT (CAST(MCDJL20 AS INTEGER) = 1)) AND (CAST(INSJL20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAU20 AS INTEGER) = 1)) AND (NOT (CAST(PRIAU20 AS INTEGER) = 1)) AND (NOT (CAST(MCDAU20 AS INTEGER) = 1)) AND (CAST(INSAU20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRSE20 AS INTEGER) = 1)) AND (NOT (CAST(PRISE20 AS INTEGER) = 1)) AND (NOT (CAST(MCDSE20 AS INTEGER) = 1)) AND (CAST(INSSE20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCROC20 AS INTEGER) = 1)) AND (NOT (CAST(PRIOC20 AS INTEGER) = 1)) AND (NOT (CAST(MCDOC20 AS INTEGER) = 1)) AND (CAST(INSOC20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRNO20 AS INTEGER) = 1)) AND (NOT (CAST(PRINO20 AS INTEGER) = 1)) AND (NOT (CAST(MCDNO20 AS INTEGER) = 1)) AND (CAST(INSNO20X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRDE20 AS INTEGER) = 1)) AND (NOT (CAST(PRIDE20 AS INTEGER) = 1)) AND (NOT (CAST(MCDDE20 AS INTEGER) = 1)) AND (CAST(INSDE20X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'TOT' AS Source, CAST(CAST((CAST(INSJA20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSFE20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMA20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAP20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMY20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJU20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJL20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAU20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSSE20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSOC20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSNO20X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSDE20X AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2020' AS meps_year, 'SLF' AS Source, CAST(CAST((NOT (CAST(INSJA20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSFE20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMA20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAP20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMY20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJU20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJL20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAU20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSSE20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSOC20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSNO20X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSDE20X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc20
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'PRV' AS Source, CAST(CAST((CAST(PRIJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRISE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIOC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRINO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'PEG' AS Source, CAST(CAST((CAST(PEGJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGSE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGOC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGNO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'PNG' AS Source, CAST(CAST((CAST(PNGJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGSE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGOC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGNO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'POG' AS Source, CAST(CAST((CAST(POGJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGSE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGOC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGNO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'PRX' AS Source, CAST(CAST((CAST(PRXJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXSE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXOC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXNO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'MCR' AS Source, CAST(CAST((CAST(MCRJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRSE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCROC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRNO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'MCD' AS Source, CAST(CAST((CAST(MCDJA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDFE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMA21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAP21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMY21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJL21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAU21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDSE21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDOC21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDNO21 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDDE21 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'OTH' AS Source, CAST(CAST(((NOT (CAST(MCRJA21 AS INTEGER) = 1)) AND (NOT (CAST(PRIJA21 AS INTEGER) = 1)) AND (NOT (CAST(MCDJA21 AS INTEGER) = 1)) AND (CAST(INSJA21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRFE21 AS INTEGER) = 1)) AND (NOT (CAST(PRIFE21 AS INTEGER) = 1)) AND (NOT (CAST(MCDFE21 AS INTEGER) = 1)) AND (CAST(INSFE21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMA21 AS INTEGER) = 1)) AND (NOT (CAST(PRIMA21 AS INTEGER) = 1)) AND (NOT (CAST(MCDMA21 AS INTEGER) = 1)) AND (CAST(INSMA21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAP21 AS INTEGER) = 1)) AND (NOT (CAST(PRIAP21 AS INTEGER) = 1)) AND (NOT (CAST(MCDAP21 AS INTEGER) = 1)) AND (CAST(INSAP21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMY21 AS INTEGER) = 1)) AND (NOT (CAST(PRIMY21 AS INTEGER) = 1)) AND (NOT (CAST(MCDMY21 AS INTEGER) = 1)) AND (CAST(INSMY21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJU21 AS INTEGER) = 1)) AND (NOT (CAST(PRIJU21 AS INTEGER) = 1)) AND (NOT (CAST(MCDJU21 AS INTEGER) = 1)) AND (CAST(INSJU21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJL21 AS INTEGER) = 1)) AND (NOT (CAST(PRIJL21 AS INTEGER) = 1)) AND (NOT (CAST(MCDJL21 AS INTEGER) = 1)) AND (CAST(INSJL21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAU21 AS INTEGER) = 1)) AND (NOT (CAST(PRIAU21 AS INTEGER) = 1)) AND (NOT (CAST(MCDAU21 AS INTEGER) = 1)) AND (CAST(INSAU21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRSE21 AS INTEGER) = 1)) AND (NOT (CAST(PRISE21 AS INTEGER) = 1)) AND (NOT (CAST(MCDSE21 AS INTEGER) = 1)) AND (CAST(INSSE21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCROC21 AS INTEGER) = 1)) AND (NOT (CAST(PRIOC21 AS INTEGER) = 1)) AND (NOT (CAST(MCDOC21 AS INTEGER) = 1)) AND (CAST(INSOC21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRNO21 AS INTEGER) = 1)) AND (NOT (CAST(PRINO21 AS INTEGER) = 1)) AND (NOT (CAST(MCDNO21 AS INTEGER) = 1)) AND (CAST(INSNO21X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRDE21 AS INTEGER) = 1)) AND (NOT (CAST(PRIDE21 AS INTEGER) = 1)) AND (NOT (CAST(MCDDE21 AS INTEGER) = 1)) AND (CAST(INSDE21X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'TOT' AS Source, CAST(CAST((CAST(INSJA21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSFE21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMA21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAP21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMY21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJU21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJL21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAU21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSSE21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSOC21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSNO21X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSDE21X AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2021' AS meps_year, 'SLF' AS Source, CAST(CAST((NOT (CAST(INSJA21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSFE21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMA21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAP21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMY21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJU21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJL21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAU21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSSE21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSOC21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSNO21X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSDE21X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc21
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'PRV' AS Source, CAST(CAST((CAST(PRIJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRISE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIOC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRINO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRIDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'PEG' AS Source, CAST(CAST((CAST(PEGJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGSE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGOC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGNO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PEGDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'PNG' AS Source, CAST(CAST((CAST(PNGJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGSE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGOC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGNO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PNGDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'POG' AS Source, CAST(CAST((CAST(POGJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGSE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGOC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGNO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(POGDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'PRX' AS Source, CAST(CAST((CAST(PRXJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXSE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXOC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXNO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(PRXDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'MCR' AS Source, CAST(CAST((CAST(MCRJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRSE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCROC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRNO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCRDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'MCD' AS Source, CAST(CAST((CAST(MCDJA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDFE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMA22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAP22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDMY22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDJL22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDAU22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDSE22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDOC22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDNO22 AS INTEGER) = 1) AS INTEGER) + CAST((CAST(MCDDE22 AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'OTH' AS Source, CAST(CAST(((NOT (CAST(MCRJA22 AS INTEGER) = 1)) AND (NOT (CAST(PRIJA22 AS INTEGER) = 1)) AND (NOT (CAST(MCDJA22 AS INTEGER) = 1)) AND (CAST(INSJA22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRFE22 AS INTEGER) = 1)) AND (NOT (CAST(PRIFE22 AS INTEGER) = 1)) AND (NOT (CAST(MCDFE22 AS INTEGER) = 1)) AND (CAST(INSFE22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMA22 AS INTEGER) = 1)) AND (NOT (CAST(PRIMA22 AS INTEGER) = 1)) AND (NOT (CAST(MCDMA22 AS INTEGER) = 1)) AND (CAST(INSMA22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAP22 AS INTEGER) = 1)) AND (NOT (CAST(PRIAP22 AS INTEGER) = 1)) AND (NOT (CAST(MCDAP22 AS INTEGER) = 1)) AND (CAST(INSAP22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRMY22 AS INTEGER) = 1)) AND (NOT (CAST(PRIMY22 AS INTEGER) = 1)) AND (NOT (CAST(MCDMY22 AS INTEGER) = 1)) AND (CAST(INSMY22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJU22 AS INTEGER) = 1)) AND (NOT (CAST(PRIJU22 AS INTEGER) = 1)) AND (NOT (CAST(MCDJU22 AS INTEGER) = 1)) AND (CAST(INSJU22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRJL22 AS INTEGER) = 1)) AND (NOT (CAST(PRIJL22 AS INTEGER) = 1)) AND (NOT (CAST(MCDJL22 AS INTEGER) = 1)) AND (CAST(INSJL22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRAU22 AS INTEGER) = 1)) AND (NOT (CAST(PRIAU22 AS INTEGER) = 1)) AND (NOT (CAST(MCDAU22 AS INTEGER) = 1)) AND (CAST(INSAU22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRSE22 AS INTEGER) = 1)) AND (NOT (CAST(PRISE22 AS INTEGER) = 1)) AND (NOT (CAST(MCDSE22 AS INTEGER) = 1)) AND (CAST(INSSE22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCROC22 AS INTEGER) = 1)) AND (NOT (CAST(PRIOC22 AS INTEGER) = 1)) AND (NOT (CAST(MCDOC22 AS INTEGER) = 1)) AND (CAST(INSOC22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRNO22 AS INTEGER) = 1)) AND (NOT (CAST(PRINO22 AS INTEGER) = 1)) AND (NOT (CAST(MCDNO22 AS INTEGER) = 1)) AND (CAST(INSNO22X AS INTEGER) = 1)) AS INTEGER) + CAST(((NOT (CAST(MCRDE22 AS INTEGER) = 1)) AND (NOT (CAST(PRIDE22 AS INTEGER) = 1)) AND (NOT (CAST(MCDDE22 AS INTEGER) = 1)) AND (CAST(INSDE22X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'TOT' AS Source, CAST(CAST((CAST(INSJA22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSFE22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMA22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAP22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSMY22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJU22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSJL22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSAU22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSSE22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSOC22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSNO22X AS INTEGER) = 1) AS INTEGER) + CAST((CAST(INSDE22X AS INTEGER) = 1) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
  UNION ALL
  SELECT DUPERSID, '2022' AS meps_year, 'SLF' AS Source, CAST(CAST((NOT (CAST(INSJA22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSFE22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMA22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAP22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSMY22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJU22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSJL22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSAU22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSSE22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSOC22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSNO22X AS INTEGER) = 1)) AS INTEGER) + CAST((NOT (CAST(INSDE22X AS INTEGER) = 1)) AS INTEGER) AS INTEGER) AS Expos FROM fyc22
)
SELECT * FROM p

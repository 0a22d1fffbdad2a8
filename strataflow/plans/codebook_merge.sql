-- One label and clean description per variable and code, earliest year 2018-2022 winning.
-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH merged AS (SELECT variable, code, arg_min(label, meps_year) AS label FROM codebook WHERE meps_year BETWEEN '2018' AND '2022' GROUP BY variable, code),
stripped AS (SELECT variable, code, label, CASE WHEN strpos(label, CAST(code AS VARCHAR) || ' ') > 0 THEN substr(label, 1, strpos(label, CAST(code AS VARCHAR) || ' ') - 1) || substr(label, strpos(label, CAST(code AS VARCHAR) || ' ') + length(CAST(code AS VARCHAR)) + 1) ELSE label END AS s FROM merged),
described AS (SELECT variable, code, label, list_reduce(list_transform(string_split(lower(s), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(s), '')[i-1], '[[:alnum:]''’]') THEN upper(c) ELSE c END), lambda a, b: a || b) AS description FROM stripped)
SELECT variable, code, label, description FROM described

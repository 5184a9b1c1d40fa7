-- Sums and counts of field-21 numbers, overall and for lines with the busiest make.
WITH lines AS (
  SELECT file_name, replace(value, chr(0), '') AS line FROM emission_lines
), nb AS (
  SELECT file_name, line,
         regexp_replace(string_split(line, chr(9))[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
), m AS (
  SELECT file_name, line,
         CASE WHEN regexp_full_match(t, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)')
              THEN TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE) END AS x
  FROM nb
), kw AS (
  SELECT string_split(line, chr(9))[4] AS make
  FROM m WHERE regexp_matches(string_split(line, chr(9))[4], '[^\x00-\x20]')
  GROUP BY 1 ORDER BY count(*) DESC, make LIMIT 1
)
SELECT coalesce(sum(x), 0.0) AS sum_all, count(x) AS n_all,
       coalesce(sum(x) FILTER (WHERE contains(line, (SELECT make FROM kw))), 0.0) AS sum_match,
       count(x) FILTER (WHERE contains(line, (SELECT make FROM kw))) AS n_match
FROM m

-- The subset report per upper-case make, plus a keyword that matches nothing.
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
, keywords AS (
  SELECT DISTINCT regexp_replace(string_split(line, chr(9))[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS keyword
  FROM m
  WHERE regexp_matches(string_split(line, chr(9))[4], '[^\x00-\x20]')
    AND regexp_replace(string_split(line, chr(9))[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        = upper(regexp_replace(string_split(line, chr(9))[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
  UNION SELECT chr(0) || 'no-match'
), whole AS (SELECT count(*) AS count_all, avg(x) AS avg_all FROM m)
SELECT k.keyword,
       (SELECT count(*) FROM m WHERE contains(m.line, k.keyword)) AS count_match,
       (SELECT count(x) FROM m WHERE contains(m.line, k.keyword)) AS value_count,
       (SELECT avg(x) FROM m WHERE contains(m.line, k.keyword)) AS avg_match,
       whole.count_all, whole.avg_all
FROM keywords k, whole

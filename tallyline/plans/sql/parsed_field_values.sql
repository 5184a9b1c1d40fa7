-- Field-21 numbers of non-blank cleaned lines, by Java's number grammar.
WITH lines AS (
  SELECT line_id, replace(value, chr(0), '') AS line FROM emission_lines
), f AS (
  SELECT line_id,
         regexp_replace(string_split(line, chr(9))[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
)
SELECT line_id, TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE) AS x
FROM f
WHERE regexp_full_match(t, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)')

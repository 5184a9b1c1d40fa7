-- Non-blank cleaned lines without a field-21 number, with the reason.
WITH lines AS (
  SELECT line_id, replace(value, chr(0), '') AS line FROM emission_lines
), f AS (
  SELECT line_id, string_split(line, chr(9))[22] AS field
  FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
)
SELECT line_id, CASE WHEN field IS NULL THEN 'short' ELSE 'unparsed' END AS reason, field
FROM f
WHERE field IS NULL OR NOT regexp_full_match(
  regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
  '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)')

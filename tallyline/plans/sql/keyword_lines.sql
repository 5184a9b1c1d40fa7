-- Cleaned lines containing the busiest make (exact field 3 with the most non-blank lines).
WITH lines AS (
  SELECT line_id, replace(value, chr(0), '') AS line FROM emission_lines
), kw AS (
  SELECT string_split(line, chr(9))[4] AS make
  FROM lines
  WHERE regexp_matches(line, '[^\x00-\x20]') AND regexp_matches(string_split(line, chr(9))[4], '[^\x00-\x20]')
  GROUP BY 1 ORDER BY count(*) DESC, make LIMIT 1
)
SELECT line_id, line FROM lines WHERE contains(line, (SELECT make FROM kw))

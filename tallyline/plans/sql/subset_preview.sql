-- The first ten non-blank cleaned lines by line_id.
SELECT line_id, line
FROM (SELECT line_id, replace(value, chr(0), '') AS line FROM emission_lines)
WHERE regexp_matches(line, '[^\x00-\x20]')
ORDER BY line_id LIMIT 10

-- Register rows with a character above U+0020, unchanged.
SELECT line_id, value
FROM emission_lines
WHERE regexp_matches(value, '[^\x00-\x20]')

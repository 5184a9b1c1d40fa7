-- Field 21 (zero-based) of every cleaned line; null when the line is too short.
SELECT line_id, string_split(replace(value, chr(0), ''), chr(9))[22] AS field
FROM emission_lines

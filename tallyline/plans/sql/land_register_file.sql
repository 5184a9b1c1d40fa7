-- The landed register: every row with NUL characters removed.
SELECT line_id, file_name, line_no, replace(value, chr(0), '') AS line
FROM emission_lines

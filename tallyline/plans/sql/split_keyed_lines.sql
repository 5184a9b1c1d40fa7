-- Console lines split at the first colon; lines without one are rejected.
SELECT entry_id,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END AS value,
       strpos(line, ':') = 0 AS rejected
FROM console_lines

-- Ones, zeros and all rows of the flag list.
SELECT count(*) FILTER (WHERE n = 1) AS ones,
       count(*) FILTER (WHERE n = 0) AS zeros,
       count(*) AS total
FROM flag_values

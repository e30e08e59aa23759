-- DuckDB counts edits in bytes, so each pair of names is first respelt in one-byte characters.
WITH people AS (
    SELECT customer_id, birth_date, location_id,
           regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS name
    FROM customers
    WHERE location_id <> '' AND name <> ''
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS name_a,
           b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes (code)) AS one_byte
    FROM people a JOIN people b USING (birth_date, location_id)
    WHERE a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b,
       min(levenshtein(translate(name_a, letters, one_byte),
                       translate(name_b, letters, one_byte)))::INT AS edits
FROM pairs
GROUP BY ALL
HAVING edits <= 2

WITH RECURSIVE people AS (
    SELECT customer_id, birth_date,
           nullif(regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g'), '') AS name,
           nullif(regexp_replace(trim(lower(email), ' '), ' +', ' ', 'g'), '') AS email
    FROM customers
    WHERE customer_id IS NOT NULL
), links (customer_id, other) AS (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (name, birth_date)
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT reached.customer_id, links.other
    FROM reached JOIN links ON links.customer_id = reached.other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL

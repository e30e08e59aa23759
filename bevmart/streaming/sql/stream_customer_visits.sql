WITH gaps AS (
    SELECT customer_id, branch_id, date,
           date > lag(date) OVER (PARTITION BY customer_id, branch_id ORDER BY date)
                  + INTERVAL 30 MINUTE AS starts_anew
    FROM billing
    WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (starts_anew) OVER (PARTITION BY customer_id, branch_id ORDER BY date)
               AS visit
    FROM gaps
)
SELECT customer_id, branch_id, min(date) AS visit_start, max(date) AS visit_end, count(*) AS bills
FROM numbered
GROUP BY customer_id, branch_id, visit

WITH bills AS (
    SELECT customer_id, date, min(date) OVER (PARTITION BY customer_id) AS first_date,
           strftime(first_date, '%Y-%m') AS cohort
    FROM billing
    WHERE customer_id IS NOT NULL AND year(date) BETWEEN 2000 AND 2009
)
SELECT cohort, date_diff('month', first_date, date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM bills
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM bills GROUP BY ALL)
    USING (cohort)
GROUP BY cohort, months_since, cohort_size

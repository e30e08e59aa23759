WITH days AS (
    SELECT customer_id, date::DATE AS day, sum(quantity) AS quantity
    FROM sales
    WHERE customer_id IS NOT NULL AND year(date) <= 2009
    GROUP BY ALL
)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS buying_days,
       (DATE '2009-12-31' - max(day))::INT AS recency_days, max(gap)::INT AS longest_gap_days,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
GROUP BY ALL

WITH sellers AS (
    SELECT branch_id, year(date)::INT AS year, employee_id, count(DISTINCT billing_id) AS bills,
           coalesce(sum(revenue), 0) AS amount
    FROM priced
    WHERE branch_id IS NOT NULL AND employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT branch_id, year, employee_id, bills, amount::DOUBLE AS revenue,
       (rank() OVER (team ORDER BY amount DESC))::INT AS revenue_rank,
       revenue / nullif(sum(amount) OVER team, 0) AS branch_share
FROM sellers
WINDOW team AS (PARTITION BY branch_id, year)

WITH bills AS (
    SELECT DISTINCT branch_id, billing_id, date FROM billing
    WHERE branch_id IS NOT NULL AND billing_id IS NOT NULL AND date IS NOT NULL
), delays AS (
    SELECT branch_id,
           greatest(0, (epoch_us(max(date) OVER earlier) - epoch_us(date)) // 1000000) AS delay
    FROM bills
    WINDOW earlier AS (PARTITION BY branch_id ORDER BY billing_id
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
)
SELECT branch_id, count(*) AS bills, count(*) FILTER (delay > 86400) AS late_bills,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL

WITH buyers AS (
    SELECT customer_id, sum(revenue) AS amount
    FROM priced
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
)
SELECT customer_id, amount::DOUBLE AS revenue, row_number() OVER largest_first AS position,
       (sum(amount) OVER largest_first)::DOUBLE / sum(amount) OVER () AS cumulative_share
FROM buyers
WINDOW largest_first AS (ORDER BY amount DESC, customer_id)

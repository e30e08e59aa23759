WITH buyers AS (
    SELECT region, year(date)::INT AS year, customer_id, coalesce(sum(liters_sold), 0) AS liters
    FROM sales
    WHERE region IS NOT NULL AND date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT region, year,
       (row_number() OVER (PARTITION BY region, year ORDER BY liters DESC, customer_id))::INT
           AS position,
       customer_id, liters::DOUBLE AS liters_sold
FROM buyers
QUALIFY position <= 10

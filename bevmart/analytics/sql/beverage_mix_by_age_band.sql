WITH cells AS (
    SELECT CASE WHEN birth_date IS NULL OR date IS NULL OR age NOT BETWEEN 0 AND 99 THEN 'unknown'
                ELSE concat(age // 10 * 10, '-', age // 10 * 10 + 9) END AS age_band,
           detail, coalesce(sum(liters_sold), 0) AS liters
    FROM customer_sales
    WHERE detail IS NOT NULL
    GROUP BY ALL
)
SELECT age_band, detail, liters::DOUBLE AS liters_sold,
       liters_sold / nullif(sum(liters) OVER (PARTITION BY age_band), 0) AS share,
       share / nullif((sum(liters) OVER (PARTITION BY detail))::DOUBLE
                      / nullif(sum(liters) OVER (), 0), 0) AS affinity
FROM cells

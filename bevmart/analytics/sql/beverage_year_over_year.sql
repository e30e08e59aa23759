WITH months AS (
    SELECT detail, date_trunc('month', date) AS month,
           coalesce(sum(liters_sold), 0)::DOUBLE AS liters_sold
    FROM sales
    WHERE detail IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT this.detail, strftime(this.month, '%Y-%m') AS year_month, this.liters_sold,
       earlier.liters_sold AS liters_year_before,
       this.liters_sold / nullif(earlier.liters_sold, 0) AS growth_factor
FROM months this
LEFT JOIN months earlier
    ON earlier.detail = this.detail AND earlier.month = this.month - INTERVAL 12 MONTH

WITH sold AS (
    SELECT year(date)::INT AS year, month(date) AS month, coalesce(sum(revenue), 0) AS revenue
    FROM priced JOIN catalogue USING (product_id)
    WHERE detail = 'Energy drink'
    GROUP BY ALL
), months AS (
    SELECT year, month, coalesce(revenue, 0) AS amount, revenue IS NOT NULL AS has_sales,
           rank() OVER (PARTITION BY year ORDER BY amount DESC) AS place
    FROM (SELECT year, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT year FROM sold))
    LEFT JOIN sold USING (year, month)
)
SELECT year, sum(amount)::DOUBLE AS year_revenue,
       (sum(amount) FILTER (month = 9))::DOUBLE AS september_revenue,
       september_revenue / nullif(year_revenue, 0) AS september_share,
       (min(place) FILTER (month = 9))::INT AS september_rank,
       (min(month) FILTER (place = 1))::INT AS peak_month,
       (count(*) FILTER (has_sales))::INT AS months_with_sales
FROM months
GROUP BY year

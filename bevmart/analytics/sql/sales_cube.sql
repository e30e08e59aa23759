SELECT grouping(region, detail, year)::INT AS level, region, detail, year,
       count(DISTINCT billing_id) AS bills, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(liters_sold), 0)::DOUBLE AS liters_sold
FROM (SELECT *, year(date)::INT AS year FROM sales)
WHERE region IS NOT NULL AND detail IS NOT NULL AND date IS NOT NULL
GROUP BY CUBE (region, detail, year)
HAVING count(*) > 0

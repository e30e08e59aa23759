WITH places AS (
    SELECT * FROM regions
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY region, state, city) = 1
), placed AS (
    SELECT coalesce(places.region, 'unknown') AS region, coalesce(state, 'unknown') AS state,
           coalesce(city, 'unknown') AS city, customer_id, quantity
    FROM sales
    LEFT JOIN (SELECT customer_id, min(location_id) AS id FROM customers GROUP BY ALL)
        USING (customer_id)
    LEFT JOIN places USING (id)
)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'region' END AS level,
       region, state, city, count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM placed
GROUP BY region, ROLLUP (state, city)

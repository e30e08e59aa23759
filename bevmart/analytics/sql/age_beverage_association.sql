WITH ages AS (
    SELECT detail, age, age // 10 AS decade, sum(liters_sold)::DOUBLE AS volume
    FROM customer_sales
    WHERE detail IS NOT NULL AND age BETWEEN 1 AND 99
    GROUP BY ALL
    HAVING volume > 0
), cells AS (
    SELECT coalesce(observed, 0) AS observed,
           of_beverage * of_decade / (SELECT sum(volume) FROM ages) AS expected
    FROM (SELECT detail, sum(volume) AS of_beverage,
                 unnest((SELECT list(DISTINCT decade) FROM ages)) AS decade
          FROM ages GROUP BY detail)
    JOIN (SELECT decade, sum(volume) AS of_decade FROM ages GROUP BY ALL) USING (decade)
    LEFT JOIN (SELECT detail, decade, sum(volume) AS observed FROM ages GROUP BY ALL)
        USING (detail, decade)
), means AS (
    SELECT *, sum(age * volume) OVER () / sum(volume) OVER () AS mean,
           sum(age * volume) OVER beverage / sum(volume) OVER beverage AS beverage_mean
    FROM ages
    WINDOW beverage AS (PARTITION BY detail)
)
SELECT coalesce(sum(volume), 0) AS liters_sold, count(DISTINCT detail)::INT AS beverages,
       count(DISTINCT decade)::INT AS age_bands,
       CASE WHEN least(beverages, age_bands) > 1
            THEN sqrt((SELECT sum((observed - expected) ** 2 / expected) FROM cells)
                      / liters_sold / (least(beverages, age_bands) - 1)) END AS cramers_v,
       CASE WHEN count(DISTINCT age) > 1
            THEN sum(volume * (beverage_mean - mean) ** 2) / sum(volume * (age - mean) ** 2)
       END AS eta_squared
FROM means

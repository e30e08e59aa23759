WITH days AS (
    SELECT region, date::DATE AS date, sum(quantity) AS quantity
    FROM sales
    WHERE region IS NOT NULL AND year(date) BETWEEN 2000 AND 2009
    GROUP BY 1, 2
), series AS (
    SELECT region, date, coalesce(quantity, 0)::BIGINT AS quantity
    FROM (SELECT region,
                 unnest(range(DATE '2000-01-01', DATE '2010-01-01', INTERVAL 1 DAY))::DATE AS date
          FROM (SELECT DISTINCT region FROM days))
    LEFT JOIN days USING (region, date)
)
SELECT *,
       (sum(quantity) OVER (PARTITION BY region ORDER BY date ROWS 27 PRECEDING))::BIGINT
           AS quantity_28_days,
       (sum(quantity) OVER (PARTITION BY region, year(date) ORDER BY date))::BIGINT
           AS quantity_year_to_date
FROM series

WITH people AS (
    SELECT gender, age, coalesce(revenue, 0)::DOUBLE AS revenue
    FROM (SELECT DISTINCT employee_id, gender, age FROM staff
          WHERE employee_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL)
    LEFT JOIN (SELECT employee_id, sum(revenue) AS revenue FROM priced GROUP BY ALL)
        USING (employee_id)
)
SELECT gender, count(*) AS employees, avg(revenue) AS mean_revenue,
       stddev_samp(revenue) AS stddev_revenue,
       CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT revenue) > 1
            THEN corr(age, revenue) END AS age_correlation
FROM people
GROUP BY ALL

WITH served AS (
    SELECT *, (year(date) - year(hired)
               - (strftime(date, '%m%d') < strftime(hired, '%m%d'))::INT)::INT AS tenure
    FROM (SELECT *, row_number() OVER () AS line FROM priced) JOIN staff USING (employee_id)
    WHERE hired <= date::DATE
    QUALIFY row_number() OVER (
        PARTITION BY line
        ORDER BY hired DESC, category DESC NULLS LAST, education_level DESC NULLS LAST) = 1
)
SELECT category, education_level, tenure, count(DISTINCT employee_id) AS employees,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM served
WHERE category IS NOT NULL AND education_level IS NOT NULL
GROUP BY ALL

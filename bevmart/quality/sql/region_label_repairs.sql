WITH labels AS (
    SELECT branch_id, region, count(*) AS bills,
           nullif(regexp_replace(trim(lower(region), ' '), ' +', ' ', 'g'), '') AS plain
    FROM billing
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id, region
), usual AS (
    SELECT branch_id, region AS usual_region, plain AS usual_plain
    FROM labels
    WHERE plain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY bills DESC, region) = 1
)
SELECT branch_id, region, bills, usual_region,
       CASE WHEN plain IS NULL THEN 'missing'
            WHEN plain = usual_plain THEN 'misspelt'
            ELSE 'other_region' END AS finding
FROM labels LEFT JOIN usual USING (branch_id)
WHERE plain IS NULL OR region <> usual_region

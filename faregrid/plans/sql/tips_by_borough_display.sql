SELECT borough,
       '$' || CAST(avg_tip AS VARCHAR) AS avg_tip,
       format('{:,d}', riders_that_tipped) AS riders_that_tipped,
       format('{:,d}', total_riders) AS total_riders,
       CAST(pct_of_tippers AS VARCHAR) || '%' AS pct_of_tippers
FROM (SELECT pickup_borough AS borough,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(CASE WHEN tips > 0 THEN tips END AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(CASE WHEN tips > 0 THEN tips END AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(CASE WHEN tips > 0 THEN tips END), 0) * 100000000) // (2 * NULLIF(COUNT(CASE WHEN tips > 0 THEN tips END), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_tip,
       COUNT(*) FILTER (WHERE tips > 0) AS riders_that_tipped,
       COUNT(*) AS total_riders,
       CAST(ROUND(CAST(CAST(CAST(COUNT(*) FILTER (WHERE tips > 0) AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_of_tippers
FROM fct_trips
WHERE pickup_borough NOT IN ('N/A', 'EWR', 'Unknown')
GROUP BY pickup_borough
ORDER BY avg_tip DESC NULLS LAST, borough) r

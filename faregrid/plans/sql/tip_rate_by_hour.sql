SELECT pickup_hour, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE tips > 0) AS tipped,
       CAST(ROUND(CAST(CAST(CAST(COUNT(*) FILTER (WHERE tips > 0) AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_tipped,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(CASE WHEN tips > 0 THEN tips END AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(CASE WHEN tips > 0 THEN tips END AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(CASE WHEN tips > 0 THEN tips END), 0) * 100000000) // (2 * NULLIF(COUNT(CASE WHEN tips > 0 THEN tips END), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_tip
FROM fct_trips
GROUP BY pickup_hour

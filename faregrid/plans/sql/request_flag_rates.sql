SELECT company, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests,
       COUNT(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requests,
       CAST(ROUND(CAST(CAST(CAST(COUNT(*) FILTER (WHERE shared_request_flag = 'Y') AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS shared_pct,
       CAST(ROUND(CAST(CAST(CAST(COUNT(*) FILTER (WHERE wav_request_flag = 'Y') AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS wav_pct
FROM fct_trips
GROUP BY company

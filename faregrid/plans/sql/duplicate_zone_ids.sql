SELECT locationid, COUNT(*) AS copies
FROM raw_zones
WHERE locationid IS NOT NULL
GROUP BY locationid
HAVING COUNT(*) > 1

SELECT Vehicle_ID, Vehicle_Type, count(*) AS Entries
FROM fuel_entries
WHERE Vehicle_Type IS NOT NULL
GROUP BY Vehicle_ID, Vehicle_Type
QUALIFY count(*) OVER (PARTITION BY Vehicle_ID) > 1

-- Date range, entry count and exact distinct vehicles.
SELECT min(Date) AS first_date, max(Date) AS last_date, count(*) AS entries, count(DISTINCT Vehicle_ID) AS vehicles
FROM fuel_entries

-- Observed days plus the 360 days after the last one.
SELECT DISTINCT Date AS ds, false AS is_future FROM fuel_entries
UNION ALL
SELECT CAST(last_day_seen + CAST(i AS INTEGER) AS DATE) AS ds, true AS is_future
FROM (SELECT max(Date) AS last_day_seen FROM fuel_entries), range(1, 361) AS t(i)

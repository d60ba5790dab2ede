-- Mileage in 40 equal-width bins between its minimum and maximum; the maximum falls in bin 40.
WITH v AS (
    SELECT Mileage_KMPL AS v FROM fuel_entries WHERE Mileage_KMPL IS NOT NULL AND NOT isnan(Mileage_KMPL)
),
r AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM v HAVING count(*) > 0
),
w AS (SELECT lo, (hi - lo) / 40 AS w FROM r),
b AS (SELECT least(CAST(floor((v - lo) / w) AS INTEGER) + 1, 40) AS bin FROM v, w),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 41) AS t(i))
SELECT bins.bin, w.lo + (bins.bin - 1) * w.w AS bin_low, w.lo + bins.bin * w.w AS bin_high, count(b.bin) AS entries
FROM bins CROSS JOIN w LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, w.lo, w.w

WITH m AS (
    SELECT Vehicle_ID, year(Date) * 12 + month(Date) AS mon, avg(Mileage_KMPL) AS mileage
    FROM fuel_entries WHERE Mileage_KMPL IS NOT NULL AND NOT isnan(Mileage_KMPL) GROUP BY 1, 2
),
t AS (
    SELECT Vehicle_ID, count(*) AS Months, round(12 * regr_slope(mileage, mon), 6) AS Trend_KMPL_Per_Year
    FROM m GROUP BY 1 HAVING count(*) >= 2
)
SELECT *, row_number() OVER (ORDER BY Trend_KMPL_Per_Year, Vehicle_ID) AS Trend_Rank FROM t

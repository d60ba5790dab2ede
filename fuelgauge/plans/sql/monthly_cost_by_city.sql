-- Cost per city and month, from each city's first to last month, gaps as 0.
WITH e AS (
    SELECT * REPLACE (
        CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END AS Fuel_Quantity_Liters,
        CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END AS Fuel_Price_Per_Liter_INR,
        CASE WHEN isnan(Total_Fuel_Cost_INR) THEN NULL ELSE Total_Fuel_Cost_INR END AS Total_Fuel_Cost_INR,
        CASE WHEN isnan(Distance_KM) THEN NULL ELSE Distance_KM END AS Distance_KM,
        CASE WHEN isnan(Mileage_KMPL) THEN NULL ELSE Mileage_KMPL END AS Mileage_KMPL,
        CASE WHEN isnan(Maintenance_Cost_INR) THEN NULL ELSE Maintenance_Cost_INR END AS Maintenance_Cost_INR)
    FROM fuel_entries
),
m AS (
    SELECT City, CAST(date_trunc('month', Date) AS DATE) AS mon, coalesce(sum(Total_Fuel_Cost_INR), 0) AS cost
    FROM e WHERE City IS NOT NULL GROUP BY 1, 2
),
b AS (SELECT City, min(mon) AS lo, max(mon) AS hi FROM m GROUP BY City),
spine AS (
    SELECT City, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS mon FROM b
)
SELECT spine.City, last_day(spine.mon) AS Month_End, coalesce(m.cost, 0) AS Total_Fuel_Cost_INR
FROM spine LEFT JOIN m ON m.City = spine.City AND m.mon = spine.mon

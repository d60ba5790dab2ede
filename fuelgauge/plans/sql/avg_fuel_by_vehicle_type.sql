-- Mean litres per entry per vehicle type.
WITH e AS (
    SELECT * REPLACE (
        CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END AS Fuel_Quantity_Liters,
        CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END AS Fuel_Price_Per_Liter_INR,
        CASE WHEN isnan(Total_Fuel_Cost_INR) THEN NULL ELSE Total_Fuel_Cost_INR END AS Total_Fuel_Cost_INR,
        CASE WHEN isnan(Distance_KM) THEN NULL ELSE Distance_KM END AS Distance_KM,
        CASE WHEN isnan(Mileage_KMPL) THEN NULL ELSE Mileage_KMPL END AS Mileage_KMPL,
        CASE WHEN isnan(Maintenance_Cost_INR) THEN NULL ELSE Maintenance_Cost_INR END AS Maintenance_Cost_INR)
    FROM fuel_entries
)
SELECT Vehicle_Type, avg(Fuel_Quantity_Liters) AS Avg_Fuel_Liters
FROM e WHERE Vehicle_Type IS NOT NULL GROUP BY Vehicle_Type

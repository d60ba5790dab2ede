-- Headline indicators of the selection: years 2024-2025, fuel types Diesel and Petrol.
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
k AS (
    SELECT coalesce(sum(Total_Fuel_Cost_INR), 0) AS Total_Fuel_Cost_INR,
        coalesce(sum(Fuel_Quantity_Liters), 0) AS Total_Fuel_Liters,
        coalesce(sum(Distance_KM), 0) AS Total_Distance_KM,
        avg(Mileage_KMPL) AS Avg_Mileage_KMPL,
        coalesce(sum(Maintenance_Cost_INR), 0) AS Total_Maint_Cost_INR,
        CAST(sum(Is_Fraud) AS BIGINT) AS Labelled_Fraud,
        CASE WHEN coalesce(sum(Distance_KM), 0) = 0 THEN 0
             ELSE coalesce(sum(Total_Fuel_Cost_INR), 0) / coalesce(sum(Distance_KM), 0) END AS Cost_Per_KM_INR,
        count(*) AS Entries,
        count(DISTINCT Vehicle_ID) AS Vehicles
    FROM e
    WHERE year(Date) IN (2024, 2025) AND Fuel_Type IN ('Diesel', 'Petrol')
)
SELECT * FROM k WHERE Entries > 0

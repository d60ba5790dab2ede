-- The eight fraud-detector features per entry, missing values as 0.
WITH m AS (
    SELECT Fuel_Type AS ft, avg(CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END) AS mean_price
    FROM fuel_entries
    WHERE Fuel_Type IS NOT NULL
    GROUP BY Fuel_Type
),
r AS (
    SELECT f.*,
        CASE WHEN isnan(f.Total_Fuel_Cost_INR) OR isnan(Distance_KM) OR Distance_KM = 0 THEN NULL
             ELSE f.Total_Fuel_Cost_INR / Distance_KM END AS Cost_Per_KM,
        CASE WHEN isnan(Fuel_Quantity_Liters) OR isnan(Distance_KM) OR Distance_KM = 0 THEN NULL
             ELSE Fuel_Quantity_Liters / Distance_KM END AS Fuel_Per_KM,
        CASE WHEN isnan(Distance_KM) OR isnan(Mileage_KMPL) OR Mileage_KMPL = 0 THEN NULL
             ELSE Distance_KM / Mileage_KMPL END AS Expected_Fuel,
        CASE WHEN isnan(f.Fuel_Price_Per_Liter_INR) THEN NULL ELSE f.Fuel_Price_Per_Liter_INR END - m.mean_price
            AS Price_Deviation
    FROM fuel_entries f
    LEFT JOIN m ON f.Fuel_Type = m.ft
),
x AS (
    SELECT * EXCLUDE (Cost_Per_KM, Fuel_Per_KM, Expected_Fuel, Price_Deviation),
        [coalesce(CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END, 0),
         coalesce(CASE WHEN isnan(Total_Fuel_Cost_INR) THEN NULL ELSE Total_Fuel_Cost_INR END, 0),
         coalesce(CASE WHEN isnan(Distance_KM) THEN NULL ELSE Distance_KM END, 0),
         coalesce(CASE WHEN isnan(Mileage_KMPL) THEN NULL ELSE Mileage_KMPL END, 0),
         coalesce(Cost_Per_KM, 0),
         coalesce(Fuel_Per_KM, 0),
         coalesce(CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END - Expected_Fuel, 0),
         coalesce(Price_Deviation, 0)] AS features
    FROM r
)
SELECT * FROM x

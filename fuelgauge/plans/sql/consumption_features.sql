-- Cost per km, litres per km, expected litres and excess litres per entry.
WITH r AS (
    SELECT *,
        CASE WHEN isnan(Total_Fuel_Cost_INR) OR isnan(Distance_KM) OR Distance_KM = 0 THEN NULL
             ELSE Total_Fuel_Cost_INR / Distance_KM END AS Cost_Per_KM,
        CASE WHEN isnan(Fuel_Quantity_Liters) OR isnan(Distance_KM) OR Distance_KM = 0 THEN NULL
             ELSE Fuel_Quantity_Liters / Distance_KM END AS Fuel_Per_KM,
        CASE WHEN isnan(Distance_KM) OR isnan(Mileage_KMPL) OR Mileage_KMPL = 0 THEN NULL
             ELSE Distance_KM / Mileage_KMPL END AS Expected_Fuel
    FROM fuel_entries
)
SELECT * EXCLUDE (Expected_Fuel), Expected_Fuel,
    CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END - Expected_Fuel AS Fuel_Excess
FROM r

WITH e AS (
    SELECT *, coalesce(abs(Total_Fuel_Cost_INR - Fuel_Quantity_Liters * Fuel_Price_Per_Liter_INR) <= 0.01, false) AS fits,
           coalesce(abs(Total_Fuel_Cost_INR - Fuel_Quantity_Liters / 100 * Fuel_Price_Per_Liter_INR) <= 0.01, false) AS fits_less
    FROM fuel_entries
)
SELECT * EXCLUDE (fits, fits_less) REPLACE (
    CASE WHEN NOT fits AND fits_less THEN Fuel_Quantity_Liters / 100 ELSE Fuel_Quantity_Liters END AS Fuel_Quantity_Liters),
    NOT fits AND fits_less AS Litres_Repaired
FROM e

-- Price minus the mean price of the entry's fuel type.
WITH m AS (
    SELECT Fuel_Type AS ft, avg(CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END) AS mean_price
    FROM fuel_entries
    WHERE Fuel_Type IS NOT NULL
    GROUP BY Fuel_Type
)
SELECT f.*, CASE WHEN isnan(f.Fuel_Price_Per_Liter_INR) THEN NULL ELSE f.Fuel_Price_Per_Liter_INR END - m.mean_price
    AS Price_Deviation
FROM fuel_entries f
LEFT JOIN m ON f.Fuel_Type = m.ft

-- The 13 model inputs and the litres label for entries with known litres.
WITH codes AS (
    SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
    FROM (
        SELECT DISTINCT 'Vehicle_Type' AS column_name, coalesce(Vehicle_Type, 'nan') AS value FROM fuel_entries
        UNION SELECT DISTINCT 'Fuel_Type', coalesce(Fuel_Type, 'nan') FROM fuel_entries
        UNION SELECT DISTINCT 'City', coalesce(City, 'nan') FROM fuel_entries
        UNION SELECT DISTINCT 'State', coalesce(State, 'nan') FROM fuel_entries
        UNION SELECT DISTINCT 'Department', coalesce(Department, 'nan') FROM fuel_entries
        UNION SELECT DISTINCT 'Route_Type', coalesce(Route_Type, 'nan') FROM fuel_entries
    )
)
SELECT f.*,
    [CAST(month(f.Date) AS DOUBLE), CAST(isodow(f.Date) - 1 AS DOUBLE), CAST(quarter(f.Date) AS DOUBLE),
     CAST(cv.code AS DOUBLE), CAST(cf.code AS DOUBLE), CAST(cc.code AS DOUBLE), CAST(cs.code AS DOUBLE),
     CASE WHEN isnan(f.Fuel_Price_Per_Liter_INR) THEN NULL ELSE f.Fuel_Price_Per_Liter_INR END, CASE WHEN isnan(f.Distance_KM) THEN NULL ELSE f.Distance_KM END, CASE WHEN isnan(f.Mileage_KMPL) THEN NULL ELSE f.Mileage_KMPL END, CASE WHEN isnan(f.Maintenance_Cost_INR) THEN NULL ELSE f.Maintenance_Cost_INR END,
     CAST(cd.code AS DOUBLE), CAST(cr.code AS DOUBLE)] AS features,
    f.Fuel_Quantity_Liters AS label
FROM fuel_entries f
LEFT JOIN codes cv ON cv.column_name = 'Vehicle_Type' AND cv.value = coalesce(f.Vehicle_Type, 'nan')
LEFT JOIN codes cf ON cf.column_name = 'Fuel_Type' AND cf.value = coalesce(f.Fuel_Type, 'nan')
LEFT JOIN codes cc ON cc.column_name = 'City' AND cc.value = coalesce(f.City, 'nan')
LEFT JOIN codes cs ON cs.column_name = 'State' AND cs.value = coalesce(f.State, 'nan')
LEFT JOIN codes cd ON cd.column_name = 'Department' AND cd.value = coalesce(f.Department, 'nan')
LEFT JOIN codes cr ON cr.column_name = 'Route_Type' AND cr.value = coalesce(f.Route_Type, 'nan')
WHERE f.Fuel_Quantity_Liters IS NOT NULL AND NOT isnan(f.Fuel_Quantity_Liters)

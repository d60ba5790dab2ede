-- Codes 0..k-1 per categorical column in ascending order, NULL as 'nan'.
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
SELECT * FROM codes

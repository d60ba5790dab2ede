-- Sorted filter options per attribute.
WITH v AS (
    SELECT DISTINCT 'year' AS attribute, lpad(CAST(year(Date) AS VARCHAR), 4, '0') AS value FROM fuel_entries
    UNION SELECT DISTINCT 'City', City FROM fuel_entries WHERE City IS NOT NULL
    UNION SELECT DISTINCT 'Fuel_Type', Fuel_Type FROM fuel_entries WHERE Fuel_Type IS NOT NULL
    UNION SELECT DISTINCT 'Vehicle_Type', Vehicle_Type FROM fuel_entries WHERE Vehicle_Type IS NOT NULL
    UNION SELECT DISTINCT 'Route_Type', Route_Type FROM fuel_entries WHERE Route_Type IS NOT NULL
)
SELECT attribute, value, CAST(row_number() OVER (PARTITION BY attribute ORDER BY value) AS INTEGER) AS position
FROM v

-- Missing values (NULL, or NaN in a double column) per column.
SELECT 'Date' AS column_name, count(*) FILTER (WHERE Date IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Vehicle_ID' AS column_name, count(*) FILTER (WHERE Vehicle_ID IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Vehicle_Type' AS column_name, count(*) FILTER (WHERE Vehicle_Type IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Driver_ID' AS column_name, count(*) FILTER (WHERE Driver_ID IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'City' AS column_name, count(*) FILTER (WHERE City IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'State' AS column_name, count(*) FILTER (WHERE State IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Fuel_Type' AS column_name, count(*) FILTER (WHERE Fuel_Type IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Fuel_Quantity_Liters' AS column_name, count(*) FILTER (WHERE Fuel_Quantity_Liters IS NULL OR isnan(Fuel_Quantity_Liters)) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Fuel_Price_Per_Liter_INR' AS column_name, count(*) FILTER (WHERE Fuel_Price_Per_Liter_INR IS NULL OR isnan(Fuel_Price_Per_Liter_INR)) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Total_Fuel_Cost_INR' AS column_name, count(*) FILTER (WHERE Total_Fuel_Cost_INR IS NULL OR isnan(Total_Fuel_Cost_INR)) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Distance_KM' AS column_name, count(*) FILTER (WHERE Distance_KM IS NULL OR isnan(Distance_KM)) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Mileage_KMPL' AS column_name, count(*) FILTER (WHERE Mileage_KMPL IS NULL OR isnan(Mileage_KMPL)) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Maintenance_Cost_INR' AS column_name, count(*) FILTER (WHERE Maintenance_Cost_INR IS NULL OR isnan(Maintenance_Cost_INR)) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Department' AS column_name, count(*) FILTER (WHERE Department IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Route_Type' AS column_name, count(*) FILTER (WHERE Route_Type IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'Is_Fraud' AS column_name, count(*) FILTER (WHERE Is_Fraud IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'upload_id' AS column_name, count(*) FILTER (WHERE upload_id IS NULL) AS missing, count(*) AS rows FROM fuel_entries
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS missing, count(*) AS rows FROM fuel_entries

-- Complete, distinct entries with positive mileage, distance and litres, over the sixteen log columns.
SELECT DISTINCT Date, Vehicle_ID, Vehicle_Type, Driver_ID, City, State, Fuel_Type, Fuel_Quantity_Liters, Fuel_Price_Per_Liter_INR, Total_Fuel_Cost_INR, Distance_KM, Mileage_KMPL, Maintenance_Cost_INR, Department, Route_Type, Is_Fraud
FROM fuel_entries
WHERE Date IS NOT NULL AND Vehicle_ID IS NOT NULL AND Vehicle_Type IS NOT NULL AND Driver_ID IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL AND Fuel_Type IS NOT NULL AND Fuel_Quantity_Liters IS NOT NULL AND NOT isnan(Fuel_Quantity_Liters) AND Fuel_Price_Per_Liter_INR IS NOT NULL AND NOT isnan(Fuel_Price_Per_Liter_INR) AND Total_Fuel_Cost_INR IS NOT NULL AND NOT isnan(Total_Fuel_Cost_INR) AND Distance_KM IS NOT NULL AND NOT isnan(Distance_KM) AND Mileage_KMPL IS NOT NULL AND NOT isnan(Mileage_KMPL) AND Maintenance_Cost_INR IS NOT NULL AND NOT isnan(Maintenance_Cost_INR) AND Department IS NOT NULL AND Route_Type IS NOT NULL AND Is_Fraud IS NOT NULL
  AND Mileage_KMPL > 0 AND NOT isnan(Mileage_KMPL) AND Distance_KM > 0 AND NOT isnan(Distance_KM) AND Fuel_Quantity_Liters > 0 AND NOT isnan(Fuel_Quantity_Liters)

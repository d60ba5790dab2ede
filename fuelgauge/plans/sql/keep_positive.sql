-- Entries with positive mileage, distance and litres.
SELECT * FROM fuel_entries
WHERE Mileage_KMPL > 0 AND NOT isnan(Mileage_KMPL) AND Distance_KM > 0 AND NOT isnan(Distance_KM) AND Fuel_Quantity_Liters > 0 AND NOT isnan(Fuel_Quantity_Liters)

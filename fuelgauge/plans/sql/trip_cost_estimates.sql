-- Expected litres and cost of each trip.
WITH t AS (
    SELECT request_id, Fuel_Price_Per_Liter_INR AS price,
        CASE WHEN Mileage_KMPL = 0 THEN NULL ELSE Distance_KM / Mileage_KMPL END AS litres
    FROM trip_requests
)
SELECT request_id, litres AS Expected_Fuel_L, litres * price AS Expected_Cost_INR FROM t

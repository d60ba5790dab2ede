-- Accuracy of litres = km / mileage against recorded litres.
WITH r AS (
    SELECT Fuel_Quantity_Liters AS y, Distance_KM / Mileage_KMPL AS p
    FROM fuel_entries
    WHERE Fuel_Quantity_Liters IS NOT NULL AND NOT isnan(Fuel_Quantity_Liters)
      AND Distance_KM IS NOT NULL AND NOT isnan(Distance_KM)
      AND Mileage_KMPL IS NOT NULL AND NOT isnan(Mileage_KMPL) AND Mileage_KMPL <> 0
),
m AS (SELECT avg(y) AS ybar FROM r)
SELECT count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
    CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN NULL
         ELSE 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS r2
FROM r, m

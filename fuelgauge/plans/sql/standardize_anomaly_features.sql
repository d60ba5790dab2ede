-- The eight features standardized with population mean and deviation; a constant position gives 0.
WITH m AS (
    SELECT Fuel_Type AS ft, avg(CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END) AS mean_price
    FROM fuel_entries
    WHERE Fuel_Type IS NOT NULL
    GROUP BY Fuel_Type
),
r AS (
    SELECT f.*,
        CASE WHEN isnan(f.Total_Fuel_Cost_INR) OR isnan(Distance_KM) OR Distance_KM = 0 THEN NULL
             ELSE f.Total_Fuel_Cost_INR / Distance_KM END AS Cost_Per_KM,
        CASE WHEN isnan(Fuel_Quantity_Liters) OR isnan(Distance_KM) OR Distance_KM = 0 THEN NULL
             ELSE Fuel_Quantity_Liters / Distance_KM END AS Fuel_Per_KM,
        CASE WHEN isnan(Distance_KM) OR isnan(Mileage_KMPL) OR Mileage_KMPL = 0 THEN NULL
             ELSE Distance_KM / Mileage_KMPL END AS Expected_Fuel,
        CASE WHEN isnan(f.Fuel_Price_Per_Liter_INR) THEN NULL ELSE f.Fuel_Price_Per_Liter_INR END - m.mean_price
            AS Price_Deviation
    FROM fuel_entries f
    LEFT JOIN m ON f.Fuel_Type = m.ft
),
x AS (
    SELECT * EXCLUDE (Cost_Per_KM, Fuel_Per_KM, Expected_Fuel, Price_Deviation),
        [coalesce(CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END, 0),
         coalesce(CASE WHEN isnan(Total_Fuel_Cost_INR) THEN NULL ELSE Total_Fuel_Cost_INR END, 0),
         coalesce(CASE WHEN isnan(Distance_KM) THEN NULL ELSE Distance_KM END, 0),
         coalesce(CASE WHEN isnan(Mileage_KMPL) THEN NULL ELSE Mileage_KMPL END, 0),
         coalesce(Cost_Per_KM, 0),
         coalesce(Fuel_Per_KM, 0),
         coalesce(CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END - Expected_Fuel, 0),
         coalesce(Price_Deviation, 0)] AS features
    FROM r
),
s AS (
    SELECT list_value(avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]), avg(features[6]), avg(features[7]), avg(features[8])) AS mu,
           list_value(stddev_pop(features[1]), stddev_pop(features[2]), stddev_pop(features[3]), stddev_pop(features[4]), stddev_pop(features[5]), stddev_pop(features[6]), stddev_pop(features[7]), stddev_pop(features[8])) AS sd
    FROM x
)
SELECT x.* EXCLUDE (features),
    [CASE WHEN sd[1] = 0 THEN 0 ELSE (features[1] - mu[1]) / sd[1] END, CASE WHEN sd[2] = 0 THEN 0 ELSE (features[2] - mu[2]) / sd[2] END, CASE WHEN sd[3] = 0 THEN 0 ELSE (features[3] - mu[3]) / sd[3] END, CASE WHEN sd[4] = 0 THEN 0 ELSE (features[4] - mu[4]) / sd[4] END, CASE WHEN sd[5] = 0 THEN 0 ELSE (features[5] - mu[5]) / sd[5] END, CASE WHEN sd[6] = 0 THEN 0 ELSE (features[6] - mu[6]) / sd[6] END, CASE WHEN sd[7] = 0 THEN 0 ELSE (features[7] - mu[7]) / sd[7] END, CASE WHEN sd[8] = 0 THEN 0 ELSE (features[8] - mu[8]) / sd[8] END] AS scaled
FROM x, s

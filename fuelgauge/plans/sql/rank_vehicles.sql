-- Weighted efficiency ranking per vehicle.
WITH e AS (
    SELECT * REPLACE (
        CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END AS Fuel_Quantity_Liters,
        CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END AS Fuel_Price_Per_Liter_INR,
        CASE WHEN isnan(Total_Fuel_Cost_INR) THEN NULL ELSE Total_Fuel_Cost_INR END AS Total_Fuel_Cost_INR,
        CASE WHEN isnan(Distance_KM) THEN NULL ELSE Distance_KM END AS Distance_KM,
        CASE WHEN isnan(Mileage_KMPL) THEN NULL ELSE Mileage_KMPL END AS Mileage_KMPL,
        CASE WHEN isnan(Maintenance_Cost_INR) THEN NULL ELSE Maintenance_Cost_INR END AS Maintenance_Cost_INR)
    FROM fuel_entries
),
t AS (
    SELECT Vehicle_ID,
        coalesce(sum(Distance_KM), 0) AS Total_Distance_KM,
    coalesce(sum(Fuel_Quantity_Liters), 0) AS Total_Fuel_Liters,
    coalesce(sum(Total_Fuel_Cost_INR), 0) AS Total_Fuel_Cost_INR,
    coalesce(sum(Maintenance_Cost_INR), 0) AS Total_Maint_Cost_INR,
    avg(Mileage_KMPL) AS Avg_Mileage_KMPL,
    count(Distance_KM) AS Num_Trips
    FROM e
    
    GROUP BY Vehicle_ID
),
c AS (
    SELECT *,
        CASE WHEN Total_Distance_KM = 0 THEN NULL ELSE Total_Fuel_Cost_INR / Total_Distance_KM END AS Cost_Per_KM_INR,
        Total_Fuel_Cost_INR + Total_Maint_Cost_INR AS Total_Cost_INR,
        CASE WHEN Total_Distance_KM = 0 THEN NULL
             ELSE (Total_Fuel_Cost_INR + Total_Maint_Cost_INR) / Total_Distance_KM END AS Overall_Cost_Per_KM
    FROM t
),
s AS (
    SELECT min(Avg_Mileage_KMPL) AS a0, max(Avg_Mileage_KMPL) AS a1,
        min(Cost_Per_KM_INR) AS c0, max(Cost_Per_KM_INR) AS c1,
        min(Total_Maint_Cost_INR) AS m0, max(Total_Maint_Cost_INR) AS m1,
        min(Total_Distance_KM) AS d0, max(Total_Distance_KM) AS d1
    FROM c
),
p AS (
    SELECT c.*,
        (Avg_Mileage_KMPL - a0) / (a1 - a0 + 1e-9) AS Score_Mileage,
        1 - (Cost_Per_KM_INR - c0) / (c1 - c0 + 1e-9) AS Score_CostPerKM,
        1 - (Total_Maint_Cost_INR - m0) / (m1 - m0 + 1e-9) AS Score_Maint,
        (Total_Distance_KM - d0) / (d1 - d0 + 1e-9) AS Score_Distance
    FROM c, s
),
q AS (
    SELECT *,
        round_even((0.35 * Score_Mileage + 0.35 * Score_CostPerKM + 0.15 * Score_Maint + 0.15 * Score_Distance)
                   * 10000, 0) / 10000 AS Efficiency_Score
    FROM p
)
SELECT Vehicle_ID, Total_Distance_KM, Total_Fuel_Liters, Total_Fuel_Cost_INR, Total_Maint_Cost_INR, Avg_Mileage_KMPL,
    Num_Trips, Cost_Per_KM_INR, Total_Cost_INR, Overall_Cost_Per_KM, Score_Mileage, Score_CostPerKM, Score_Maint,
    Score_Distance, Efficiency_Score,
    row_number() OVER (ORDER BY Efficiency_Score DESC NULLS LAST, Vehicle_ID) AS Rank
FROM q

-- Pearson correlation of every ordered pair of measures over pairwise-complete rows, 2 dp half to even.
WITH e AS (
    SELECT row_number() OVER () AS rid,
        CASE WHEN isnan(Fuel_Quantity_Liters) THEN NULL ELSE Fuel_Quantity_Liters END AS Fuel_Quantity_Liters,
        CASE WHEN isnan(Fuel_Price_Per_Liter_INR) THEN NULL ELSE Fuel_Price_Per_Liter_INR END AS Fuel_Price_Per_Liter_INR,
        CASE WHEN isnan(Total_Fuel_Cost_INR) THEN NULL ELSE Total_Fuel_Cost_INR END AS Total_Fuel_Cost_INR,
        CASE WHEN isnan(Distance_KM) THEN NULL ELSE Distance_KM END AS Distance_KM,
        CASE WHEN isnan(Mileage_KMPL) THEN NULL ELSE Mileage_KMPL END AS Mileage_KMPL,
        CASE WHEN isnan(Maintenance_Cost_INR) THEN NULL ELSE Maintenance_Cost_INR END AS Maintenance_Cost_INR
    FROM fuel_entries
),
long AS (
    UNPIVOT e ON Fuel_Quantity_Liters, Fuel_Price_Per_Liter_INR, Total_Fuel_Cost_INR, Distance_KM, Mileage_KMPL, Maintenance_Cost_INR INTO NAME col VALUE v
),
names AS (SELECT unnest(['Fuel_Quantity_Liters', 'Fuel_Price_Per_Liter_INR', 'Total_Fuel_Cost_INR', 'Distance_KM', 'Mileage_KMPL', 'Maintenance_Cost_INR']) AS col),
stats AS (
    SELECT a.col AS col_a, b.col AS col_b, count(*) AS n,
        regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
    FROM long a JOIN long b ON a.rid = b.rid
    GROUP BY a.col, b.col
)
SELECT na.col AS col_a, nb.col AS col_b,
    CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN round_even(s.sxy / sqrt(s.sxx * s.syy) * 100, 0) / 100 END AS corr
FROM names na CROSS JOIN names nb
LEFT JOIN stats s ON s.col_a = na.col AND s.col_b = nb.col

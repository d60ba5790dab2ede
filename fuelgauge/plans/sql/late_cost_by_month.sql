WITH m AS (
    SELECT strftime(Date, '%Y-%m') AS Month, strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS Loaded_Month, count(*) AS Entries,
           coalesce(sum(CASE WHEN NOT isnan(Total_Fuel_Cost_INR) THEN Total_Fuel_Cost_INR END), 0) AS Added_Cost_INR
    FROM fuel_entries GROUP BY 1, 2
),
k AS (SELECT *, sum(Added_Cost_INR) OVER (PARTITION BY Month ORDER BY Loaded_Month) AS Known_Cost_INR FROM m)
SELECT *, Known_Cost_INR / nullif(sum(Added_Cost_INR) OVER (PARTITION BY Month), 0) AS Known_Share FROM k

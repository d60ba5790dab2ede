-- Entries and percentage (1 dp, half to even) per fuel type.
WITH s AS (SELECT Fuel_Type, count(*) AS Entries FROM fuel_entries WHERE Fuel_Type IS NOT NULL GROUP BY Fuel_Type)
SELECT Fuel_Type, Entries, round_even(Entries * 100.0 / sum(Entries) OVER () * 10, 0) / 10 AS Percent
FROM s

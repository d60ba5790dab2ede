-- Month, weekday (Monday 0), quarter and year of each entry.
SELECT *, month(Date) AS Month, isodow(Date) - 1 AS Day_Of_Week, quarter(Date) AS Quarter, year(Date) AS Year
FROM fuel_entries

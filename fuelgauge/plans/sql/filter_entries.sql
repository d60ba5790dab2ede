-- Entries of 2025 in Kavrin or Harnet.
SELECT * FROM fuel_entries
WHERE year(Date) IN (2025) AND City IN ('Kavrin', 'Harnet')

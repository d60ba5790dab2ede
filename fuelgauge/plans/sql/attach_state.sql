-- Each entry with the state of its city from the lookup table.
SELECT f.*, c.State AS Lookup_State
FROM fuel_entries f
LEFT JOIN city_states c ON f.City = c.City

WITH cities AS (
    SELECT e.City AS stored, c.City AS known, c.State AS state,
           row_number() OVER (PARTITION BY e.City ORDER BY c.City <> e.City, c.City, c.State) AS choice
    FROM (SELECT DISTINCT City FROM fuel_entries) e
    JOIN city_states c ON lower(trim(nfc_normalize(c.City), ' ')) = lower(trim(nfc_normalize(e.City), ' '))
),
fuels AS (SELECT unnest(['Petrol', 'Diesel', 'CNG']) AS fuel)
SELECT e.* REPLACE (
    coalesce(c.known, e.City) AS City,
    coalesce(e.State, c.state) AS State,
    coalesce(f.fuel, e.Fuel_Type) AS Fuel_Type)
FROM fuel_entries e
LEFT JOIN cities c ON c.stored = e.City AND c.choice = 1
LEFT JOIN fuels f ON lower(f.fuel) = lower(trim(nfc_normalize(e.Fuel_Type), ' '))

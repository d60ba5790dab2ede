-- State from the city's first log row; department from the log's first row.
WITH ranked AS (
    SELECT City, State,
        row_number() OVER (PARTITION BY City ORDER BY Date, loaded_at, State ASC NULLS LAST) AS rn
    FROM fuel_entries
    WHERE City IS NOT NULL
),
dept AS (
    SELECT Department FROM fuel_entries ORDER BY Date, loaded_at, Department ASC NULLS LAST LIMIT 1
)
SELECT t.request_id, r.State, (SELECT Department FROM dept) AS Department
FROM trip_requests t
LEFT JOIN ranked r ON r.City = t.City AND r.rn = 1

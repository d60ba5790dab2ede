-- Fourier seasonality terms of every observed day (t = days since 1970-01-01).
WITH d AS (
    SELECT DISTINCT Date AS ds, CAST(Date - DATE '1970-01-01' AS DOUBLE) AS t FROM fuel_entries
)
SELECT ds,
    sin(2 * pi() * 1 * t / 30.5) AS monthly_sin_1,
    cos(2 * pi() * 1 * t / 30.5) AS monthly_cos_1,
    sin(2 * pi() * 2 * t / 30.5) AS monthly_sin_2,
    cos(2 * pi() * 2 * t / 30.5) AS monthly_cos_2,
    sin(2 * pi() * 3 * t / 30.5) AS monthly_sin_3,
    cos(2 * pi() * 3 * t / 30.5) AS monthly_cos_3,
    sin(2 * pi() * 4 * t / 30.5) AS monthly_sin_4,
    cos(2 * pi() * 4 * t / 30.5) AS monthly_cos_4,
    sin(2 * pi() * 5 * t / 30.5) AS monthly_sin_5,
    cos(2 * pi() * 5 * t / 30.5) AS monthly_cos_5,
    sin(2 * pi() * 1 * t / 365.25) AS yearly_sin_1,
    cos(2 * pi() * 1 * t / 365.25) AS yearly_cos_1,
    sin(2 * pi() * 2 * t / 365.25) AS yearly_sin_2,
    cos(2 * pi() * 2 * t / 365.25) AS yearly_cos_2,
    sin(2 * pi() * 3 * t / 365.25) AS yearly_sin_3,
    cos(2 * pi() * 3 * t / 365.25) AS yearly_cos_3,
    sin(2 * pi() * 4 * t / 365.25) AS yearly_sin_4,
    cos(2 * pi() * 4 * t / 365.25) AS yearly_cos_4,
    sin(2 * pi() * 5 * t / 365.25) AS yearly_sin_5,
    cos(2 * pi() * 5 * t / 365.25) AS yearly_cos_5,
    sin(2 * pi() * 6 * t / 365.25) AS yearly_sin_6,
    cos(2 * pi() * 6 * t / 365.25) AS yearly_cos_6,
    sin(2 * pi() * 7 * t / 365.25) AS yearly_sin_7,
    cos(2 * pi() * 7 * t / 365.25) AS yearly_cos_7,
    sin(2 * pi() * 8 * t / 365.25) AS yearly_sin_8,
    cos(2 * pi() * 8 * t / 365.25) AS yearly_cos_8,
    sin(2 * pi() * 9 * t / 365.25) AS yearly_sin_9,
    cos(2 * pi() * 9 * t / 365.25) AS yearly_cos_9,
    sin(2 * pi() * 10 * t / 365.25) AS yearly_sin_10,
    cos(2 * pi() * 10 * t / 365.25) AS yearly_cos_10,
    sin(2 * pi() * 1 * t / 7) AS weekly_sin_1,
    cos(2 * pi() * 1 * t / 7) AS weekly_cos_1,
    sin(2 * pi() * 2 * t / 7) AS weekly_sin_2,
    cos(2 * pi() * 2 * t / 7) AS weekly_cos_2,
    sin(2 * pi() * 3 * t / 7) AS weekly_sin_3,
    cos(2 * pi() * 3 * t / 7) AS weekly_cos_3
FROM d

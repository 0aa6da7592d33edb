-- Calendar, cyclical, holiday and Fourier features of every series and time.
WITH times AS (
    SELECT DISTINCT series_id, ts, hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER - 1 AS day_of_week,
        day(ts)::INTEGER AS day_of_month, month(ts)::INTEGER AS month,
        2 * pi() * hour / 24 AS daily,
        2 * pi() * (hour + 24 * day_of_week) / 168 AS weekly,
        2 * pi() * (hour + 24 * dayofyear(ts)) / 8760 AS annual
    FROM price_readings
)
SELECT series_id, ts, hour, day_of_week, day_of_month, month,
    quarter(ts)::INTEGER AS quarter, year(ts)::INTEGER AS year,
    sin(daily) AS hour_sin, cos(daily) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    (day_of_week >= 5)::INTEGER AS is_weekend,
    (hour BETWEEN 8 AND 18)::INTEGER AS is_business_hours,
    (strftime(ts, '%m-%d') IN ('01-01', '12-25') OR month = 4 AND day_of_month <= 7 AND day_of_week = 6)::INTEGER
        AS is_holiday,
    sin(daily) AS fourier_daily_sin_1, cos(daily) AS fourier_daily_cos_1,
    sin(2 * daily) AS fourier_daily_sin_2, cos(2 * daily) AS fourier_daily_cos_2,
    sin(3 * daily) AS fourier_daily_sin_3, cos(3 * daily) AS fourier_daily_cos_3,
    sin(weekly) AS fourier_weekly_sin_1, cos(weekly) AS fourier_weekly_cos_1,
    sin(2 * weekly) AS fourier_weekly_sin_2, cos(2 * weekly) AS fourier_weekly_cos_2,
    sin(annual) AS fourier_annual_sin_1, cos(annual) AS fourier_annual_cos_1
FROM times

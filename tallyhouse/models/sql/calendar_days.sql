SELECT d::DATE AS date_id, d::DATE AS date_day, dayofweek(d) + 1 AS day_of_week,
       dayname(d) AS day_of_week_name, dayname(d)[:3] AS day_of_week_name_short,
       day(d) AS day_of_month, dayofyear(d) AS day_of_year, week(d) AS week_of_year,
       month(d) AS month_of_year, monthname(d) AS month_name, monthname(d)[:3] AS month_name_short,
       quarter(d) AS quarter_of_year, year(d) AS year_number,
       date_trunc('month', d)::DATE AS month_start, date_trunc('quarter', d)::DATE AS quarter_start,
       date_trunc('year', d)::DATE AS year_start,
       isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday
FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 DAY) days(d)

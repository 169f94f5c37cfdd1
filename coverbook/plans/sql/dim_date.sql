SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS calendar_date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, strftime(d, '%b') AS month_short, strftime(d, '%Y-%m') AS year_month,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       strftime(d, '%U')::BIGINT AS week_number, d - dayofweek(d)::INTEGER AS week_start_date,
       isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2035-12-31', INTERVAL 1 DAY))::DATE AS d)

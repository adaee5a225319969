SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month, monthname(day) AS month_name,
    strftime(day, '%a') AS weekday
FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS days(day)

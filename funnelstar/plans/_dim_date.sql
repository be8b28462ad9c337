-- Calendar 2023-01-01 .. 2027-12-31 (DuckDB).
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, d AS Date, strftime(d, '%Y-%m') AS YearMonth
FROM (SELECT CAST(DATE '2023-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(1826) t(i))

-- Every region on every day of the history.
SELECT day::DATE AS day, region
FROM generate_series(DATE '2023-09-03', DATE '2024-01-30', INTERVAL 1 DAY) days(day),
     unnest(['CA', 'NY', 'WA', 'OR']) regions(region)

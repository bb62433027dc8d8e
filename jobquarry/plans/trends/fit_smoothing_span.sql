WITH steps AS (
    SELECT *, row_number() OVER in_order AS step, lead(n) OVER in_order AS next_n
    FROM ${region_series}
    WHERE date <= ${run_day}
    WINDOW in_order AS (PARTITION BY series ORDER BY date)
),
levels AS (
    SELECT a.series, span::INT AS span, a.step, a.next_n,
           weighted_avg(b.n, pow(1 - 2 / (span + 1), a.step - b.step)) AS level
    FROM steps a JOIN steps b ON a.series = b.series AND b.step <= a.step, range(2, 29) spans(span)
    GROUP BY ALL
),
errors AS (
    SELECT series, span, avg((next_n - level) ** 2) AS mse, arg_max(level, step) AS forecast,
           min(mse) OVER (PARTITION BY series) AS lowest
    FROM levels
    GROUP BY series, span
    HAVING count(*) > 1
)
SELECT series, span, mse, forecast,
       span = min(span) FILTER (mse - lowest <= lowest * 1e-9) OVER (PARTITION BY series) AS best
FROM errors

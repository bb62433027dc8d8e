WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY date) AS step FROM ${region_series}
)
SELECT a.date, a.series, a.n,
       sum(b.n * pow(0.75, a.step - b.step)) / sum(pow(0.75, a.step - b.step)) AS ewma
FROM steps a JOIN steps b ON a.series = b.series AND b.step <= a.step
GROUP BY ALL

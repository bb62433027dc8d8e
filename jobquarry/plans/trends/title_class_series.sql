SELECT date, series, count(*) FILTER (title_class = series) AS n
FROM ${counted_postings}, unnest(['AI', 'ANA', 'DE', 'DS', 'ML', 'PRG', 'STAT']) names(series)
GROUP BY date, series

SELECT date, series, count(*) FILTER (region = series) AS n
FROM ${counted_postings}, unnest(['CA', 'NY', 'WA', 'OR']) names(series)
GROUP BY date, series

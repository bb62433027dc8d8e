SELECT date,
       count(*) FILTER (region = 'CA') AS n_ca,
       count(*) FILTER (region = 'NY') AS n_ny,
       count(*) FILTER (region = 'WA') AS n_wa,
       count(*) FILTER (region = 'OR') AS n_or
FROM ${counted_postings}
GROUP BY date

SELECT date,
       count(*) FILTER (title_class = 'AI') AS n_ai,
       count(*) FILTER (title_class = 'ANA') AS n_ana,
       count(*) FILTER (title_class = 'DE') AS n_de,
       count(*) FILTER (title_class = 'DS') AS n_ds,
       count(*) FILTER (title_class = 'ML') AS n_ml,
       count(*) FILTER (title_class = 'PRG') AS n_prg,
       count(*) FILTER (title_class = 'STAT') AS n_stat
FROM ${counted_postings}
GROUP BY date

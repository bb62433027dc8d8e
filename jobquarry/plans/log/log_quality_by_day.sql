SELECT s.delivered_at::DATE AS day,
       count(*) AS n_rows,
       count(*) - count(DISTINCT [title, company, location, link, date, text]) AS n_repeats,
       count(*) FILTER (list_count([title, company, location, link, date, text]) < 6) AS n_missing,
       count(*) FILTER (date IS NOT NULL AND s.day IS NULL) AS n_bad_date,
       count(*) FILTER (s.day < delivered_at::DATE) AS n_late,
       count(*) FILTER (s.day > delivered_at::DATE) AS n_ahead,
       count(*) FILTER (region IS NULL) AS n_no_region,
       count(*) FILTER (text IS NULL OR NOT regexp_matches(text, '[A-Za-z]')) AS n_no_text
FROM ${placed_sightings} s
GROUP BY 1

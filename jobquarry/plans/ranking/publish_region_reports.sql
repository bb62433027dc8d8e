WITH escaped AS (
    SELECT *, list_transform([link, title, company, city], lambda value: coalesce(value, '')
        .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
    ) AS cells
    FROM ${rank_postings}
)
SELECT region, rank,
       '<a href="https://jobs.example.com' || cells[1] || '">' || cells[2] || '</a>' AS title_cell,
       cells[3] AS company_cell, date, cells[4] AS city_cell, state, score,
       'postings last updated 2024-01-30 12:00' AS footer
FROM escaped

SELECT region, title, company, city, state, date, link
FROM ${posting_facts}
WHERE title_class <> 'NA' AND region IS NOT NULL AND ${run_day} - date <= 14

-- The postings that the trends count.
SELECT date, region, title_class
FROM ${posting_facts}
WHERE date IS NOT NULL AND region IS NOT NULL AND title_class <> 'NA'

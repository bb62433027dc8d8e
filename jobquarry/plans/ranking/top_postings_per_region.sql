SELECT region, rank, '[' || title || '](https://jobs.example.com' || link || ')' AS title_link,
       company, date, city, state, score
FROM ${rank_postings}
WHERE rank <= 20

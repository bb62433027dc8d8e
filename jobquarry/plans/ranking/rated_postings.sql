SELECT title, company, city, state, title_class, liked
FROM ${posting_facts} JOIN posting_ratings USING (title, company, city, state)
WHERE liked IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY title, company, city, state ORDER BY rated_at DESC, rating_id DESC
) = 1

SELECT title, company, city, state, ((hash % 350 + 350) % 350)::INT AS bucket, count(*) AS tf
FROM ${hashed_bigrams}
GROUP BY ALL

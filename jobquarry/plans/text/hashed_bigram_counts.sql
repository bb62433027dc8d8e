SELECT title, company, city, state,
       coalesce(list(bucket ORDER BY bucket) FILTER (tf > 0), []) AS buckets,
       coalesce(list(tf ORDER BY bucket) FILTER (tf > 0), []) AS counts
FROM (${bucket_counts} UNION ALL BY NAME SELECT title, company, city, state FROM ${dedup_postings})
GROUP BY ALL

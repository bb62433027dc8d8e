SELECT bucket::INT AS bucket,
       count(tf) AS df,
       (SELECT count(*) FROM ${dedup_postings}) AS n_postings,
       ln(((SELECT count(*) FROM ${dedup_postings}) + 1) / (count(tf) + 1)) AS idf
FROM range(350) buckets(bucket)
LEFT JOIN ${bucket_counts} USING (bucket)
GROUP BY bucket

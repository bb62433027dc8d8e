SELECT *, tf * ln(
    ((SELECT count(*) FROM ${dedup_postings}) + 1) / (count(*) OVER (PARTITION BY bucket) + 1)
) AS weight
FROM ${bucket_counts}

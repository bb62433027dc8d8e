SELECT bucket, earlier.df AS old_df, later.df, later.n_postings, later.idf
FROM ${fit_idf} earlier
JOIN ${fit_idf logged_sightings=logged_and_delivered_sightings} later USING (bucket)

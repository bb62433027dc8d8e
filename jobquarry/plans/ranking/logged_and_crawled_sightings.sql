-- The log after the daily run, whose statement provides the table crawled.
SELECT * FROM sightings UNION ALL SELECT * FROM crawled

-- The log that postings are made from.
SELECT * FROM sightings

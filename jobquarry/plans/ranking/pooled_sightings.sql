-- The sightings of both tables of pages, whose statement provides the table pooled.
SELECT * FROM pooled

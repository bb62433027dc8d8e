-- Sightings with place, valid day and title class.
SELECT s.*, t.title_class
FROM ${placed_sightings} s
JOIN ${classify_titles} t ON s.title IS NOT DISTINCT FROM t.title

-- The good records among the raw lines.
SELECT title, company, location, link, date, text, delivered_at, line_id
FROM ${read_sighting_log} JOIN log_lines USING (line_id)
WHERE status = 'ok'

SELECT line_id, strftime(delivered_at, '%Y/%m/%d/%H') AS folder,
       title, company, location, link, date, text
FROM ${read_sighting_log} JOIN log_lines USING (line_id)
WHERE status = 'ok'

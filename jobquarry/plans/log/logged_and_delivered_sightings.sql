SELECT * FROM sightings UNION ALL SELECT * EXCLUDE (line_id) FROM ${delivered_sightings}

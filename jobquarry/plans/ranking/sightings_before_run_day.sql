SELECT * FROM sightings WHERE delivered_at < TIMESTAMP '2024-01-30 00:00:00'

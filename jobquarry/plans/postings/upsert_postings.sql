SELECT title, company, city, state, date, last_seen, link, text
FROM ${posting_facts logged_sightings=logged_and_delivered_sightings}

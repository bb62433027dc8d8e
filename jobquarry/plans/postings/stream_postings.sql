SELECT title, company, city, state, date, last_seen, link, text, n_sightings FROM ${posting_facts}

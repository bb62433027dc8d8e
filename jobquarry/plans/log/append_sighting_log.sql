SELECT title, company, location, link, date, text, day FROM ${placed_sightings}

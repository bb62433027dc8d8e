SELECT * FROM ${rank_postings logged_sightings=logged_and_delivered_sightings}

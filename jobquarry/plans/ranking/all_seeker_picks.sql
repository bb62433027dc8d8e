SELECT DISTINCT title, company, state FROM seeker_picks

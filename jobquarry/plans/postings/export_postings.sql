SELECT max(n.job_id) AS job_id, p.title, p.company, p.state, p.city, p.date, p.link, p.text
FROM ${number_sightings} n
JOIN ${normalize_locations} l ON n.location IS NOT DISTINCT FROM l.location
JOIN ${posting_facts} p
  ON (p.title, p.company, p.city, p.state, p.last_seen, p.link, p.text)
     IS NOT DISTINCT FROM (n.title, n.company, l.city, l.state, n.date, n.link, n.text)
GROUP BY ALL

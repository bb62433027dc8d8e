SELECT r.*, by_region.ewma AS region_ewma, by_class.ewma AS class_ewma
FROM ${rank_postings logged_sightings=delivered_sightings} r
JOIN ${classify_titles logged_sightings=delivered_sightings} t USING (title)
JOIN ${region_trends logged_sightings=delivered_sightings} by_region
  ON by_region.date = r.date AND by_region.series = r.region
JOIN ${title_class_trends logged_sightings=delivered_sightings} by_class
  ON by_class.date = r.date AND by_class.series = t.title_class

SELECT station, coalesce(label, station) AS location, region FROM stations WHERE region IS NOT NULL

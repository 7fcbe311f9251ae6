SELECT fips, state, county, attribute, value, source_file, batch_date,
  min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM county_feed GROUP BY fips, state, county, attribute, value, source_file, batch_date

cd AS (
  SELECT fips AS fips_code, state AS state_code, county AS county_name, attribute, value,
         source_file, batch_date, loaded_at, 0 AS processed_flag
  FROM county_feed
)

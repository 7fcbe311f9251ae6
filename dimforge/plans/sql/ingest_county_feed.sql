-- needs: cd
SELECT fips_code, state_code, county_name, attribute, value, source_file, batch_date, loaded_at,
  processed_flag
FROM cd

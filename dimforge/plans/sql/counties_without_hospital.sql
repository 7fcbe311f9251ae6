-- needs: cdim, hst
SELECT c.county_dim_id, c.fips_code, c.state_code, c.county_name, c.median_household_income, c.poverty_rate
FROM cdim c
WHERE c.current_flag = 'Y' AND NOT EXISTS (
  SELECT 1 FROM hst h
  WHERE h.batch_date = (SELECT max(batch_date) FROM hospital_feed)
    AND lower(h.county_name) = lower(c.county_name) AND h.state_code = c.state_code)

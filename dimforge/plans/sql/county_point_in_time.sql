-- needs: cat
SELECT as_of_date, fips_code, county_dim_id, state_code, county_name, median_household_income,
  poverty_rate, poverty_rate_0_17, deep_poverty_rate
FROM cat WHERE as_of_date IN (SELECT batch_date FROM county_feed)

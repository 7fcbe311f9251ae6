-- needs: cp
SELECT batch_date, fips_code, state_code, county_name, median_household_income, poverty_rate,
  poverty_rate_0_17, deep_poverty_rate
FROM cp

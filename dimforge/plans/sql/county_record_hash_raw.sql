-- needs: cp
SELECT batch_date, fips_code, state_code, county_name,
  sha256(concat_ws('|', median_household_income, poverty_rate, poverty_rate_0_17, deep_poverty_rate)) AS record_hash
FROM cp

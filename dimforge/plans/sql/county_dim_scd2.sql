-- needs: cdim
SELECT county_dim_id, fips_code, state_code, county_name, median_household_income, poverty_rate,
  poverty_rate_0_17, deep_poverty_rate, poverty_band, income_band, deep_poverty_band, record_hash,
  scd2_start_date, scd2_end_date, current_flag
FROM cdim

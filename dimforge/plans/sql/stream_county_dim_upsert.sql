-- needs: cdim
SELECT county_dim_id, fips_code, median_household_income, poverty_rate, poverty_rate_0_17,
  deep_poverty_rate, record_hash, scd2_start_date, scd2_end_date, current_flag
FROM cdim

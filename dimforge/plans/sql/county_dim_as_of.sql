-- needs: cdim
SELECT as_of_date, fips_code, county_dim_id, state_code, county_name, median_household_income, poverty_rate,
  poverty_rate_0_17, deep_poverty_rate, poverty_band, income_band, deep_poverty_band, scd2_start_date, scd2_end_date
FROM cdim JOIN (
  SELECT DISTINCT last_day(CAST(m AS DATE)) AS as_of_date
  FROM (SELECT unnest(generate_series(date_trunc('month', min(batch_date))::TIMESTAMP, max(batch_date)::TIMESTAMP,
                                      INTERVAL 1 MONTH)) AS m FROM county_feed)
) ON as_of_date BETWEEN scd2_start_date AND scd2_end_date

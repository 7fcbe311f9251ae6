-- needs: cscrub
cdim AS (
  SELECT w.*,
    CASE WHEN w.poverty_rate >= 0.20 THEN 'High' WHEN w.poverty_rate >= 0.10 THEN 'Medium' ELSE 'Low' END AS poverty_band,
    CASE WHEN w.median_household_income < 50000 THEN 'Below Average'
         WHEN w.median_household_income <= 80000 THEN 'Average' ELSE 'Above Average' END AS income_band,
    CASE WHEN w.deep_poverty_rate >= 15 THEN 'High Deep Poverty'
         WHEN w.deep_poverty_rate >= 5 THEN 'Moderate Deep Poverty' ELSE 'Low Deep Poverty' END AS deep_poverty_band
  FROM (
    SELECT row_number() OVER (ORDER BY v.batch_date, TRY_CAST(v.fips_code AS DECIMAL(38,0)) NULLS LAST, v.fips_code) AS county_dim_id,
      v.fips_code, v.state_code, v.county_name,
      CAST(round(TRY_CAST(v.median_household_income AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS median_household_income,
      CAST(round(TRY_CAST(v.poverty_rate AS DECIMAL(38,10)), 4) AS DECIMAL(6,4)) AS poverty_rate,
      CAST(round(TRY_CAST(v.poverty_rate_0_17 AS DECIMAL(38,10)), 4) AS DECIMAL(6,4)) AS poverty_rate_0_17,
      CAST(round(TRY_CAST(v.deep_poverty_rate AS DECIMAL(38,10)), 4) AS DECIMAL(6,4)) AS deep_poverty_rate,
      v.record_hash, v.batch_date AS scd2_start_date,
      coalesce(v.next_start - 1, DATE '9999-12-31') AS scd2_end_date,
      CASE WHEN v.next_start IS NULL THEN 'Y' ELSE 'N' END AS current_flag
    FROM (
      SELECT s.*, lead(s.batch_date) OVER (PARTITION BY s.fips_code ORDER BY s.batch_date) AS next_start
      FROM (
        SELECT c.*, lag(c.record_hash) OVER (PARTITION BY c.fips_code ORDER BY c.batch_date) AS prev_hash
        FROM (SELECT * FROM cscrub WHERE status = 'clean') c
      ) s
      WHERE s.prev_hash IS NULL OR s.prev_hash <> s.record_hash
    ) v
  ) w
)

-- needs: hfact
SELECT CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS date_dim_id, hospital_dim_id,
  p AS poverty_rate, i AS median_household_income, d AS deep_poverty_rate,
  CAST(least(greatest((2 * n + 3750000) // 7500000, 100), 1000) / 100 AS DECIMAL(6,2)) AS risk_access_index
FROM (SELECT DISTINCT batch_date, hospital_dim_id, p, i, d, n FROM hfact_in)

-- needs: hdim, cat, tdim, hscrub
cmatch AS (
  SELECT as_of_date AS batch_date, lower(county_name) AS cl, state_code,
    min(county_dim_id) AS county_dim_id, min(poverty_rate) AS p,
    min(median_household_income) AS i, min(deep_poverty_rate) AS d
  FROM cat GROUP BY as_of_date, lower(county_name), state_code
),
hfact_in AS (
  SELECT s.batch_date, k.hospital_dim_id, m.county_dim_id, t.hospital_type_dim_id, m.p, m.i, m.d,
    s.emergency_flag_2025 AS e, s.birthing_friendly_flag_2025 AS b, s.overall_rating_2025 AS r,
    CAST((1500 * least(greatest(coalesce(m.p, 0), 0), 100)
          + 750 * least(greatest(coalesce(m.d, 0), 0), 100)
          + 150000 - least(greatest(coalesce(m.i, 0), 0), 150000)) * 10000 AS HUGEINT) AS n
  FROM hst s
  JOIN hkeys k USING (facility_id)
  JOIN cmatch m ON m.batch_date = s.batch_date AND m.cl = lower(s.county_name)
                AND m.state_code = s.state_code
  JOIN (SELECT DISTINCT facility_id, batch_date, hospital_type_normalized FROM hscrub
        WHERE status = 'clean') ty ON ty.facility_id = s.facility_id AND ty.batch_date = s.batch_date
  JOIN tdim t ON t.hospital_type_name = ty.hospital_type_normalized
),
hfact AS (
  SELECT CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS date_dim_id,
    CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS fact_insert_date_dim_id,
    hospital_dim_id, county_dim_id, hospital_type_dim_id,
    CAST(least(greatest((2 * n + 3750000) // 7500000, 100), 1000) / 100 AS DECIMAL(6,2)) AS risk_access_index,
    CASE WHEN p >= 0.20 AND i < 50000 AND d >= 0.10 THEN 1 ELSE 0 END AS high_risk_area,
    CAST(CASE WHEN e THEN 1.0 ELSE 0.5 END AS DECIMAL(6,4)) AS availability_score,
    CAST(CASE WHEN r IS NOT NULL THEN 0.7 * r + CASE WHEN b THEN 0.2 ELSE 0 END
                                      + CASE WHEN e THEN 0.1 ELSE 0 END END AS DECIMAL(6,4)) AS quality_score
  FROM hfact_in
)

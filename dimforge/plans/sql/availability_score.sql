-- needs: hfact
SELECT DISTINCT CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS date_dim_id, hospital_dim_id,
  e AS emergency_flag_2025, CAST(CASE WHEN e THEN 1.0 ELSE 0.5 END AS DECIMAL(6,4)) AS availability_score
FROM hfact_in

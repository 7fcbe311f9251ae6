-- needs: hfact
SELECT DISTINCT CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS date_dim_id, hospital_dim_id,
  CASE WHEN p >= 0.20 AND i < 50000 AND d >= 0.10 THEN 1 ELSE 0 END AS high_risk_area
FROM hfact_in

-- needs: hfact
SELECT DISTINCT CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS date_dim_id, hospital_dim_id,
  r AS overall_rating_2025, b AS birthing_friendly_flag_2025, e AS emergency_flag_2025,
  CAST(CASE WHEN r IS NOT NULL THEN 0.7 * r + CASE WHEN b THEN 0.2 ELSE 0 END
       + CASE WHEN e THEN 0.1 ELSE 0 END END AS DECIMAL(6,4)) AS quality_score
FROM hfact_in

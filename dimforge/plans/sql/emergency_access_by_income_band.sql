-- needs: hfact, cdim
SELECT f.date_dim_id, c.income_band, count(*) AS hospitals,
  count(*) FILTER (WHERE f.availability_score = 1.0) AS emergency_hospitals,
  CAST(count(*) FILTER (WHERE f.availability_score = 1.0) AS DOUBLE) / count(*) AS emergency_share,
  CAST(sum(f.quality_score) AS DOUBLE) / count(f.quality_score) AS avg_quality
FROM hfact f JOIN cdim c USING (county_dim_id)
GROUP BY f.date_dim_id, c.income_band

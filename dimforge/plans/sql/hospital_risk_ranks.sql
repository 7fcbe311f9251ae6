-- needs: hfact
SELECT date_dim_id, hospital_dim_id, hospital_type_dim_id, county_dim_id, risk_access_index,
  row_number() OVER (ORDER BY risk_access_index DESC, hospital_dim_id, date_dim_id, hospital_type_dim_id) AS overall_rank,
  row_number() OVER (PARTITION BY county_dim_id ORDER BY risk_access_index DESC, hospital_dim_id, date_dim_id, hospital_type_dim_id) AS county_rank
FROM hfact

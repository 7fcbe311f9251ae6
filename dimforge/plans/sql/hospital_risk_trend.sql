-- needs: hfact
SELECT hospital_dim_id, hospital_type_dim_id, date_dim_id, risk_access_index, previous_risk,
  CAST(risk_access_index - previous_risk AS DECIMAL(7,2)) AS risk_change
FROM (SELECT *, lag(risk_access_index) OVER (PARTITION BY hospital_dim_id, hospital_type_dim_id ORDER BY date_dim_id) AS previous_risk
      FROM hfact)

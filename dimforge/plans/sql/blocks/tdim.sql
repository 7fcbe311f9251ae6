-- needs: hscrub
tdim AS (
  SELECT row_number() OVER (ORDER BY first_batch_date, hospital_type_name) AS hospital_type_dim_id,
    hospital_type_name, first_batch_date
  FROM (SELECT hospital_type_normalized AS hospital_type_name, min(batch_date) AS first_batch_date
        FROM hscrub
        WHERE status = 'clean' AND hospital_type IS NOT NULL AND hospital_type_normalized IS NOT NULL
        GROUP BY hospital_type_normalized)
)

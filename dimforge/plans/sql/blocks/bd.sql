bd AS (
  SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS batch_idx
  FROM (SELECT batch_date FROM hospital_feed UNION SELECT batch_date FROM county_feed)
)

SELECT batch_date, CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS date_dim_id,
  CAST(strftime(batch_date, '%Y%m%d') AS INTEGER) AS fact_insert_date_dim_id
FROM (SELECT DISTINCT batch_date FROM hospital_feed)

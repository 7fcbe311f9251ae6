SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_dim_id, CAST(d AS DATE) AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT unnest(generate_series(CAST(make_date(year(min(batch_date)), 1, 1) AS TIMESTAMP),
                                    CAST(make_date(year(max(batch_date)), 12, 31) AS TIMESTAMP),
                                    INTERVAL 1 DAY)) AS d
      FROM (SELECT batch_date FROM hospital_feed UNION ALL SELECT batch_date FROM county_feed))

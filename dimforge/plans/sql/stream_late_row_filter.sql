SELECT 'hospital' AS feed, batch_date,
  count(*) FILTER (WHERE loaded_at < CAST(batch_date AS TIMESTAMPTZ) + INTERVAL 60 DAY) AS accepted,
  count(*) FILTER (WHERE loaded_at >= CAST(batch_date AS TIMESTAMPTZ) + INTERVAL 60 DAY) AS diverted
FROM hospital_feed GROUP BY batch_date
UNION ALL
SELECT 'county', batch_date,
  count(*) FILTER (WHERE loaded_at < CAST(batch_date AS TIMESTAMPTZ) + INTERVAL 60 DAY),
  count(*) FILTER (WHERE loaded_at >= CAST(batch_date AS TIMESTAMPTZ) + INTERVAL 60 DAY)
FROM county_feed GROUP BY batch_date

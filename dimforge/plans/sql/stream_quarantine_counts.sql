-- needs: hscrub
SELECT CAST(date_trunc('day', loaded_at AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start,
  (CAST(date_trunc('day', loaded_at AT TIME ZONE 'UTC') AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end,
  reason, count(*) AS rejected
FROM hscrub WHERE status = 'rejected' GROUP BY ALL

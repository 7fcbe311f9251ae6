-- needs: spres
SELECT batch_date, state_code,
  CASE WHEN prev_batch IS NULL THEN 'insert' ELSE 'update' END AS action,
  CASE WHEN prev_batch IS NULL THEN false ELSE state_name IS DISTINCT FROM p_name END AS name_changed,
  CASE WHEN prev_batch IS NULL THEN false ELSE census_region IS DISTINCT FROM p_region END AS region_changed,
  CASE WHEN prev_batch IS NULL THEN false ELSE population IS DISTINCT FROM p_pop END AS population_changed
FROM spres
WHERE prev_batch IS NULL OR state_name IS DISTINCT FROM p_name
   OR census_region IS DISTINCT FROM p_region OR population IS DISTINCT FROM p_pop

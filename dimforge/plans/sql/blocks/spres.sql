-- needs: cscrub, sref
spres AS (
  SELECT p.*,
    lag(p.batch_date) OVER w AS prev_batch,
    lag(p.state_name) OVER w AS p_name, lag(p.census_region) OVER w AS p_region,
    lag(p.population) OVER w AS p_pop,
    lead(p.batch_date) OVER w AS next_batch_date
  FROM (SELECT DISTINCT c.batch_date, c.state_code, r.state_name, r.census_region, r.population
        FROM cscrub c JOIN sref r ON r.batch_date = c.batch_date AND r.state_code = c.state_code
        WHERE c.status = 'clean') p
  WINDOW w AS (PARTITION BY p.state_code ORDER BY p.batch_date)
),
skeys AS (
  SELECT state_code, row_number() OVER (ORDER BY first_batch, state_code) AS state_dim_id
  FROM (SELECT state_code, min(batch_date) AS first_batch FROM spres GROUP BY state_code)
),
sdim AS (
  SELECT k.state_dim_id, p.state_code, p.state_name, p.census_region, p.population, 'Y' AS current_flag
  FROM spres p JOIN skeys k USING (state_code)
  WHERE p.next_batch_date IS NULL
)

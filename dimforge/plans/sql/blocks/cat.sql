-- needs: cdim, bd
cat AS (
  SELECT b.batch_date AS as_of_date, c.*
  FROM cdim c JOIN bd b ON b.batch_date >= c.scd2_start_date AND b.batch_date <= c.scd2_end_date
)

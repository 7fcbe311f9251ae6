-- needs: hscrub
odim AS (
  SELECT row_number() OVER (ORDER BY first_batch_date, ownership_group) AS hospital_ownership_dim_id,
    ownership_group, first_batch_date
  FROM (SELECT o.ownership_group, min(h.batch_date) AS first_batch_date
        FROM hscrub h JOIN ownership_rules o ON lower(o.match_text) = lower(h.hospital_ownership)
        WHERE h.status = 'clean' AND h.hospital_ownership IS NOT NULL
        GROUP BY o.ownership_group)
)

SELECT h.facility_id, h.batch_date, h.hospital_ownership,
  CASE WHEN h.hospital_ownership IS NULL OR trim(h.hospital_ownership) = '' THEN NULL
       ELSE coalesce((SELECT o.ownership_group FROM ownership_rules o
                      WHERE lower(h.hospital_ownership) LIKE '%' || o.match_text || '%'
                      ORDER BY o.priority LIMIT 1), 'OTHER') END AS ownership_group
FROM hospital_feed h

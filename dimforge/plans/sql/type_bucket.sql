SELECT h.facility_id, h.batch_date, h.hospital_type,
  CASE WHEN h.hospital_type IS NULL OR trim(h.hospital_type) = '' THEN NULL
       ELSE coalesce((SELECT t.hospital_type FROM type_rules t
                      WHERE lower(h.hospital_type) LIKE '%' || lower(t.match_text) || '%'
                      ORDER BY t.priority LIMIT 1), 'OTHER') END AS hospital_type_normalized
FROM hospital_feed h

-- needs: hs
hscrub AS (
  SELECT x.*,
    CASE WHEN x.reason IS NULL THEN 'clean' ELSE 'rejected' END AS status,
    CASE WHEN x.reason IS NULL THEN x._ef END AS emergency_flag,
    CASE WHEN x.reason IS NULL THEN x._bf END AS birthing_friendly_flag,
    CASE WHEN x.reason IS NULL AND x.hospital_ownership IS NOT NULL AND trim(x.hospital_ownership) <> ''
      THEN coalesce((SELECT o.ownership_group FROM ownership_rules o
                     WHERE lower(x.hospital_ownership) LIKE '%' || o.match_text || '%'
                     ORDER BY o.priority LIMIT 1), 'OTHER') END AS ownership_group,
    CASE WHEN x.reason IS NULL AND x.hospital_type IS NOT NULL AND trim(x.hospital_type) <> ''
      THEN coalesce((SELECT t.hospital_type FROM type_rules t
                     WHERE lower(x.hospital_type) LIKE '%' || lower(t.match_text) || '%'
                     ORDER BY t.priority LIMIT 1), 'OTHER') END AS hospital_type_normalized,
    CASE WHEN x.reason IS NULL THEN sha256(concat_ws('|', x.facility_id, CAST(x._ef AS VARCHAR),
      CAST(x._bf AS VARCHAR), x.hospital_overall_rating)) END AS record_hash
  FROM (
    SELECT h.*, em.standardized_flag AS _ef,
      CASE WHEN h.birthing_friendly_designation IS NOT NULL THEN bm.standardized_flag END AS _bf,
      CASE WHEN h.zip_code IS NULL THEN 'zip code is null'
           WHEN length(trim(h.zip_code)) <> 5 THEN 'zip code must be exactly 5 characters'
           WHEN NOT regexp_full_match(h.zip_code, '[0-9]{5}') THEN 'zip code must contain only digits'
           WHEN em.standardized_flag IS NULL OR em.standardized_flag NOT IN (0, 1)
             THEN 'invalid emergency flag value found, unmapped source value'
           WHEN h.birthing_friendly_designation IS NOT NULL
                AND (bm.standardized_flag IS NULL OR bm.standardized_flag NOT IN (0, 1))
             THEN 'invalid birthing friendly designation, unmapped source value'
      END AS reason
    FROM hs h
    LEFT JOIN emergency_service_map em ON em.source_value = h.emergency_services
    LEFT JOIN birthing_friendly_map bm ON bm.source_value = h.birthing_friendly_designation
  ) x
)

SELECT map_name, source_value, count(*) AS lines, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM (
  SELECT 'emergency_service_map' AS map_name, emergency_services AS source_value, batch_date FROM hospital_feed
  WHERE emergency_services NOT IN (SELECT source_value FROM emergency_service_map WHERE standardized_flag IN (0, 1))
  UNION ALL
  SELECT 'birthing_friendly_map', meets_criteria_for_birthing_friendly_designation, batch_date FROM hospital_feed
  WHERE meets_criteria_for_birthing_friendly_designation
    NOT IN (SELECT source_value FROM birthing_friendly_map WHERE standardized_flag IN (0, 1))
  UNION ALL
  SELECT 'ownership_rules', hospital_ownership, batch_date FROM hospital_feed
  WHERE trim(hospital_ownership) <> ''
    AND NOT EXISTS (SELECT 1 FROM ownership_rules WHERE lower(hospital_ownership) LIKE '%' || match_text || '%')
  UNION ALL
  SELECT 'type_rules', f.hospital_type, batch_date FROM hospital_feed f
  WHERE trim(f.hospital_type) <> ''
    AND NOT EXISTS (SELECT 1 FROM type_rules r WHERE lower(f.hospital_type) LIKE '%' || lower(r.match_text) || '%')
  UNION ALL
  SELECT 'state_codes', state, batch_date FROM county_feed c
  WHERE state IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM state_codes s WHERE s.state_code = c.state AND s.effective_date = (
      SELECT max(effective_date) FROM state_codes e WHERE e.effective_date <= c.batch_date))
)
GROUP BY map_name, source_value

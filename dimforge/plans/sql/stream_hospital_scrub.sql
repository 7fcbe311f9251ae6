-- needs: hscrub
SELECT facility_id, batch_date, loaded_at, status, reason, emergency_flag, birthing_friendly_flag,
  ownership_group, hospital_type_normalized, record_hash
FROM hscrub

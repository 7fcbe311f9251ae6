-- needs: hdim
SELECT hospital_dim_id, facility_id, record_hash, emergency_flag_2025, birthing_friendly_flag_2025,
  overall_rating_2025, emergency_flag_2024, birthing_friendly_flag_2024, overall_rating_2024
FROM hdim

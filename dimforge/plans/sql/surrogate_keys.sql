-- needs: hdim
SELECT DISTINCT s.facility_id, s.first_batch_date, k.hospital_dim_id
FROM hst s JOIN hkeys k USING (facility_id)

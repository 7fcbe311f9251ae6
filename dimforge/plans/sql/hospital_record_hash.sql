-- needs: hscrub
SELECT facility_id, batch_date, loaded_at, record_hash FROM hscrub WHERE status = 'clean'

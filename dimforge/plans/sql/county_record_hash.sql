-- needs: cscrub
SELECT batch_date, fips_code, state_code, county_name, record_hash FROM cscrub WHERE status = 'clean'

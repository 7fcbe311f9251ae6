-- needs: odim
SELECT hospital_ownership_dim_id, ownership_group FROM odim

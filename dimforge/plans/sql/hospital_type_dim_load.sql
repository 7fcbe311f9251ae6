-- needs: tdim
SELECT hospital_type_dim_id, hospital_type_name FROM tdim

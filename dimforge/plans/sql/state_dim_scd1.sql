-- needs: spres
SELECT state_dim_id, state_code, state_name, census_region, population, current_flag FROM sdim

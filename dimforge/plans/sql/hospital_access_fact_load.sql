-- needs: hfact
SELECT * FROM hfact

-- needs: hdim
SELECT * FROM hdim

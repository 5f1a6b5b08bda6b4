-- uses: user_stretches
SELECT * FROM user_stretches WHERE n_tx >= 3

WITH steps AS (SELECT *, day AS scope FROM dated)
SELECT * FROM {chain_ends} JOIN {owners} USING (card_num)

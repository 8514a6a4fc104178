SELECT * FROM dated JOIN {owners} USING (card_num) WHERE valid_to <= day

SELECT lower(trim(party, (FROM white_space))) AS party, month, premium::DECIMAL(38, 9) AS premium
FROM accounting_closing

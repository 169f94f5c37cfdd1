SELECT *
FROM party_rules
SEMI JOIN stg_transactions ON party_key IS NOT DISTINCT FROM charged_party

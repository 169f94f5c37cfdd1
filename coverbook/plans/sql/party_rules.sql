-- The id, name and type of every partner key in any row of the billing feed.
SELECT (('0x' || md5(party_key)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS party_id, party_key,
       array_to_string([
           upper(word[1]) || word[2:]
           FOR word IN regexp_extract_all(
               replace(party_key, '_', ' '), '(?s)(?:[^[:punct:]\t-\r\x{85}\p{Z}]|[''`=])+|.'
           )
       ], '') AS party_name,
       CASE regexp_extract(party_key, '(re|digital|land)$')
           WHEN 're' THEN 'Reinsurer' WHEN 'digital' THEN 'digital_partner' WHEN 'land' THEN 'property_partner'
           ELSE 'partner' END AS party_type
FROM (SELECT DISTINCT charged_party AS party_key FROM cleaned_feed)

SELECT (('0x' || md5(product_group)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS product_group_id,
       product_group AS product_group_key,
       array_to_string([
           upper(word[1]) || word[2:]
           FOR word IN regexp_extract_all(product_group, '(?s)(?:[^[:punct:]\t-\r\x{85}\p{Z}]|[''`=])+|.')
       ], '') AS product_group_name,
       coalesce(category, 'others') AS product_category
FROM (SELECT DISTINCT product_group FROM stg_contracts)
LEFT JOIN (
    VALUES ('dog', 'pets'), ('cat', 'pets'), ('dental', 'health'), ('car', 'property'), ('vehicle', 'property'),
           ('liability', 'liability'), ('legal', 'liability')
) AS categories(product_group, category) USING (product_group)

-- The characters that trimming removes: all Unicode white space.
SELECT string_agg(chr(code::INTEGER), '') AS characters
FROM range(9, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\t-\r\x{85}\p{Z}]')

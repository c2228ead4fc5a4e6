-- files: each filter file, decoded if it is sound. file_bits: the bits in its words.
headers AS (
    SELECT site_id, file_name, hex(file_bytes) AS digits, octet_length(file_bytes) AS size,
           try_cast(regexp_extract(file_name, '^filter([1-9]|10)\z', 1) AS INT) AS bucket,
           try_cast('0x' || digits[1:8] AS BIGINT) AS m,
           try_cast('0x' || digits[9:16] AS BIGINT) AS k,
           try_cast('0x' || digits[17:24] AS BIGINT) AS used
    FROM filter_files
),
bodies AS (
    SELECT site_id, file_name, m, k,
           [(u - if(u >= 1::HUGEINT << 63, 1::HUGEINT << 64, 0))::BIGINT
            FOR u IN [('0x' || w)::UBIGINT::HUGEINT
                      FOR w IN regexp_extract_all(digits[25:24 + 16 * used], '.{16}')]] AS words
    FROM headers
    WHERE bucket IS NOT NULL AND size >= 12 + 8 * used AND used <= ceil(m / 64)
      AND (m = 0 AND k = 0 OR m BETWEEN 1 AND 2147483647 AND k BETWEEN 1 AND 2147483647)
),
file_bits AS (
    SELECT site_id, file_name, m, 64 * (w - 1) + j AS pos
    FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS w
        FROM bodies
    ),
         range(64) AS bit(j)
    WHERE (word >> j) & 1 = 1
),
files AS (
    SELECT site_id, file_name,
           CASE WHEN bucket IS NULL THEN 'stray' WHEN b.m IS NULL THEN 'corrupt'
                ELSE 'ok' END AS status,
           bucket, if(status = 'ok', 'murmur2', NULL) AS scheme, b.m, b.k::INT AS k,
           list_resize(words, ceil(b.m / 64)::BIGINT, 0) AS words
    FROM headers
    LEFT JOIN (
        SELECT * FROM bodies ANTI JOIN (FROM file_bits WHERE pos >= m) USING (site_id, file_name)
    ) b USING (site_id, file_name)
)

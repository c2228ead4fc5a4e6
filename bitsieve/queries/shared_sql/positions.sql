-- From pairs (grp, key) and shapes to (grp, key, i, m, k, hash, pos). Arithmetic is modulo 2^32.
encoded AS (
    SELECT scheme, key, max(k) AS steps, strlen(key)::UBIGINT AS size, hex(encode(key)) AS digits
    FROM pairs JOIN shapes USING (grp)
    GROUP BY scheme, key
),
cut AS (
    SELECT scheme, key, steps, size,
           [('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::UBIGINT
            FOR b IN regexp_extract_all(digits || '00', '.{2,8}')] AS little_endian
    FROM encoded
),
scrambled AS MATERIALIZED (
    SELECT scheme, key, steps, size, mixed[:-2] AS blocks,
           CASE scheme WHEN 'murmur3' THEN mixed[-1] ELSE list_reduce(
               [if(b < 128, b, b + 4294967040)::UBIGINT
                FOR b IN [(little_endian[-1]::BIGINT >> (8 * j)) & 255
                    FOR j IN range((size % 4)::INT)]],
               lambda t, b: xor(t * 256, b) % 4294967296, 0::UBIGINT) END AS tail
    FROM (
        SELECT *, CASE scheme
            WHEN 'murmur3' THEN [(x * 32768 + (x >> 17)) % 4294967296 * 461845907 % 4294967296
                                 FOR x IN [b * 3432918353 % 4294967296 FOR b IN little_endian]]
            ELSE [xor(x, x >> 24) * 1540483477 % 4294967296
                  FOR x IN [b * 1540483477 % 4294967296 FOR b IN little_endian]] END AS mixed
        FROM cut
    )
),
chain(scheme, key, i, h) AS (
    SELECT scheme, key, 0, 0::UBIGINT FROM scrambled
    UNION ALL
    SELECT scheme, key, i + 1, if(scheme = 'murmur3', xor(c3, c3 >> 16), xor(c2, c2 >> 15))
    FROM (
        SELECT *, xor(a3, a3 >> 16) * 2246822507 % 4294967296 AS b3,
               xor(b3, b3 >> 13) * 3266489909 % 4294967296 AS c3,
               if(size % 4 = 0, a2, xor(a2, tail) * 1540483477 % 4294967296) AS b2,
               xor(b2, b2 >> 13) * 1540483477 % 4294967296 AS c2
        FROM (
            SELECT scheme, key, i, size, tail,
                   xor(list_reduce(blocks, lambda s, b:
                       ((xor(s, b) * 8192 + (xor(s, b) >> 19)) * 5 + 3864292196) % 4294967296, h),
                       xor(tail, size)) AS a3,
                   list_reduce(blocks, lambda s, b: xor(s * 1540483477 % 4294967296, b),
                       xor(h, size)) AS a2
            FROM chain JOIN scrambled USING (scheme, key)
            WHERE i < steps
        )
    )
)
SELECT grp, key, i, m, k,
       (h::BIGINT - if(h >= 2147483648, 4294967296, 0))::INT AS hash,
       if(scheme = 'murmur3', (hash % m + m) % m, abs(hash::BIGINT) % m) AS pos
FROM pairs JOIN shapes USING (grp) JOIN chain USING (scheme, key)
WHERE i BETWEEN 1 AND k

-- From bits to the words that are not zero.
words AS (
    SELECT grp, pos // 64 AS word_idx,
           sum((1::HUGEINT << (pos % 64)) * if(pos % 64 = 63, -1, 1))::BIGINT AS word
    FROM bits
    GROUP BY ALL
)

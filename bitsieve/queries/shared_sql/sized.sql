-- From wanted (grp, n, scheme, p) to shapes.
shapes AS (
    SELECT grp, n, scheme,
           if(n = 0, 0, greatest(1, round(-n * ln(p::DOUBLE) / (ln(2) * ln(2)))))::BIGINT AS m,
           if(n = 0, 0, greatest(1, round(m * ln(2) / n)))::INT AS k
    FROM wanted
)

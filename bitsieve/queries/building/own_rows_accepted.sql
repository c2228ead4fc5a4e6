WITH $bucket_filters, $filled
SELECT grp AS bucket, scheme, m, k, set_bits, position_sum, n AS own_rows_accepted
FROM shapes JOIN fills USING (grp)

WITH $bucket_filters, $filled
SELECT grp AS bucket, scheme, m, k, set_bits, position_sum FROM shapes JOIN fills USING (grp)

buckets AS (SELECT range::INT AS bucket FROM range(1, 11))

SELECT * EXCLUDE (seq) FROM ${numbered_price_versions} WHERE seq = 1

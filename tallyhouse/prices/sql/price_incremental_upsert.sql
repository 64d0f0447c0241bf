SELECT * EXCLUDE (fetched, place) FROM ${ranked_versions} WHERE place = 1

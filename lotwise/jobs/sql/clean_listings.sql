-- uses: typed_raw_rows
SELECT * EXCLUDE (row_id, n_seen, place) FROM typed_raw_rows WHERE place = 1

-- uses: typed_raw_rows
SELECT * EXCLUDE (place) FROM typed_raw_rows WHERE place = 1

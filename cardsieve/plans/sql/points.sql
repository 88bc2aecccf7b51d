SELECT * FROM postcodes WHERE isfinite(lat) AND isfinite(lon)

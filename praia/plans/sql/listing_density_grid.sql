-- Listings and rows per 0.005-degree grid cell per date.
SELECT extracted_date,
    floor(lat / 0.005e0)::INTEGER AS cell_lat, floor(lon / 0.005e0)::INTEGER AS cell_lon,
    count(DISTINCT href) AS listings, count(*) AS row_count
FROM flat_listing_rows
WHERE href IS NOT NULL AND isfinite(lat) AND isfinite(lon)
GROUP BY ALL

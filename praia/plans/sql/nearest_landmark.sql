-- Nearest shoreline point and rounded haversine distance per distinct position.
WITH pts AS (
    SELECT DISTINCT lat, lon FROM flat_listing_rows
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
),
d AS (
    SELECT pts.lat, pts.lon, s.landmark_id,
        2 * 6367000.0e0 * asin(sqrt(pow(sin((radians(s.lat) - radians(pts.lat)) / 2), 2)
            + cos(radians(pts.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(pts.lon)) / 2), 2))) AS dist
    FROM pts, shoreline_points s
)
SELECT lat, lon, arg_min(landmark_id, (dist, landmark_id)) AS landmark_id, round(min(dist), 2) AS distance_m
FROM d GROUP BY lat, lon

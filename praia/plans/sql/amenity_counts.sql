-- Listings holding each amenity code per date, and their share.
WITH l AS (
    SELECT extracted_date, count(DISTINCT href) AS total
    FROM flat_listing_rows WHERE href IS NOT NULL GROUP BY extracted_date
),
h AS (
    SELECT extracted_date, href, unnest(amenities) AS amenity
    FROM flat_listing_rows WHERE href IS NOT NULL
)
SELECT h.extracted_date, h.amenity, count(DISTINCT h.href) AS listings,
    count(DISTINCT h.href) / any_value(l.total) AS share
FROM h JOIN l USING (extracted_date)
WHERE h.amenity IS NOT NULL
GROUP BY h.extracted_date, h.amenity

-- Median price per m2 with and without each amenity, per city and date.
WITH u AS (
    SELECT extracted_date, href, area,
        min(title) AS title, min(description) AS description, min(street) AS street,
        min(streetNumber) AS streetNumber, min(neighborhood) AS neighborhood, min(city) AS city,
        min(state) AS state, min(zipcode) AS zipcode, min(lat) AS lat, min(lon) AS lon,
        min(price) AS price, min(monthlyCondoFee) AS monthlyCondoFee, min(yearlyIptu) AS yearlyIptu,
        min(bedrooms) AS bedrooms, min(bathrooms) AS bathrooms, min(suites) AS suites,
        min(parkingSpace) AS parkingSpace, min(amenities) AS amenities
    FROM flat_listing_rows
    WHERE href IS NOT NULL
    GROUP BY extracted_date, href, area
),
k AS (
    SELECT *,
        nullif(lower(regexp_replace(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS city_key,
        nullif(lower(regexp_replace(regexp_replace(nfc_normalize(neighborhood), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS neighborhood_key
    FROM u
),
p AS (
    SELECT *, price::DOUBLE / area AS ppsqm FROM k WHERE price > 0 AND area > 0
),
codes AS (
    SELECT DISTINCT extracted_date, a AS amenity
    FROM (SELECT extracted_date, unnest(amenities) AS a FROM k) WHERE a IS NOT NULL
),
x AS (
    SELECT p.extracted_date, p.city_key, c.amenity, p.ppsqm,
        coalesce(list_contains(p.amenities, c.amenity), false) AS has
    FROM p JOIN codes c ON p.extracted_date = c.extracted_date
)
SELECT extracted_date, city_key, amenity,
    count(*) FILTER (WHERE has) AS with_units,
    count(*) FILTER (WHERE NOT has) AS without_units,
    median(ppsqm) FILTER (WHERE has) AS with_median,
    median(ppsqm) FILTER (WHERE NOT has) AS without_median,
    median(ppsqm) FILTER (WHERE has) / median(ppsqm) FILTER (WHERE NOT has) AS ratio
FROM x
GROUP BY ALL

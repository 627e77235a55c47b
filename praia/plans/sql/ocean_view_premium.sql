-- Sea-view price premium per neighborhood and date.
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
v AS (
    SELECT *, coalesce(description LIKE '%frente para o mar%' OR description LIKE '%frente pro mar%'
        OR description LIKE '%vista para o mar%' OR description LIKE '%vista pro mar%'
        OR description LIKE '%vista ao mar%' OR description LIKE '% mar %', false) AS view
    FROM p
)
SELECT extracted_date, city_key, neighborhood_key,
    count(*) FILTER (WHERE view) AS view_units,
    count(*) FILTER (WHERE NOT view) AS plain_units,
    median(ppsqm) FILTER (WHERE view) AS view_median,
    median(ppsqm) FILTER (WHERE NOT view) AS plain_median,
    median(ppsqm) FILTER (WHERE view) / median(ppsqm) FILTER (WHERE NOT view) - 1 AS premium
FROM v
GROUP BY ALL

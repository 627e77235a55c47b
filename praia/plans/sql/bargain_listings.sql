-- Ten cheapest units per m2 in each neighborhood on the latest date.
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
r AS (
    SELECT city_key, neighborhood_key,
        row_number() OVER (PARTITION BY city_key, neighborhood_key ORDER BY ppsqm, href, area) AS rank,
        href, area, price, ppsqm
    FROM p WHERE extracted_date = (SELECT max(extracted_date) FROM flat_listing_rows)
)
SELECT city_key, neighborhood_key, rank::INTEGER AS rank, href, area, price, ppsqm FROM r WHERE rank <= 10

-- Units beyond three IQRs of their neighborhood's price-per-m2 quartiles.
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
q AS (
    SELECT extracted_date, city_key, neighborhood_key,
        quantile_cont(ppsqm, 0.25) AS q1, quantile_cont(ppsqm, 0.75) AS q3
    FROM p GROUP BY ALL HAVING count(*) >= 8
),
j AS (
    SELECT p.extracted_date, p.href, p.area, p.city_key, p.neighborhood_key, p.ppsqm, q.q1, q.q3,
        CASE WHEN p.ppsqm > q.q3 + 3 * (q.q3 - q.q1) THEN 'high'
             WHEN p.ppsqm < q.q1 - 3 * (q.q3 - q.q1) THEN 'low' END AS direction
    FROM p JOIN q ON p.extracted_date = q.extracted_date
        AND p.city_key IS NOT DISTINCT FROM q.city_key
        AND p.neighborhood_key IS NOT DISTINCT FROM q.neighborhood_key
)
SELECT * FROM j WHERE direction IS NOT NULL

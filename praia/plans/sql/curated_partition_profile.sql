-- Rows per curated neighborhood folder per date.
WITH r AS (
    SELECT extracted_date, nullif(neighborhood, '') AS partition, count(*) AS rows
    FROM flat_listing_rows GROUP BY ALL
)
SELECT extracted_date, partition, rows, rows / sum(rows) OVER (PARTITION BY extracted_date) AS share
FROM r

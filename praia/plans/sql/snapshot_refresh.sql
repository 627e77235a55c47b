-- Per lake: dates with raw JSON objects whose curated snapshot is not committed.
WITH s AS (
    SELECT
        regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 1) AS lake,
        regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 2) AS stage,
        try_cast(regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 3) AS DATE) AS extracted_date,
        regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 4) AS rest
    FROM lake_objects
),
p AS (
    SELECT lake, extracted_date,
        count(*) FILTER (WHERE stage = 'raw' AND NOT contains(rest, '/') AND suffix(rest, '.json')) AS raw_files,
        bool_or(stage = 'curated' AND rest = '_SUCCESS') AS curated,
        bool_or(stage = 'processed' AND rest = '_SUCCESS') AS processed_committed
    FROM s WHERE lake <> '' AND extracted_date IS NOT NULL
    GROUP BY lake, extracted_date
)
SELECT lake, extracted_date, raw_files, processed_committed FROM p WHERE raw_files > 0 AND NOT curated

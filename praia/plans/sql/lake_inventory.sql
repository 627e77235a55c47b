-- Per lake, stage and date: objects, bytes, data files, leftovers, commit state, partitions.
WITH s AS (
    SELECT *,
        regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 1) AS lake,
        regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 2) AS stage,
        try_cast(regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 3) AS DATE) AS extracted_date,
        regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$', 4) AS rest
    FROM lake_objects
),
t AS (
    SELECT *, list_contains(string_split(rest, '/'), '_temporary') AS temp FROM s
    WHERE lake <> '' AND extracted_date IS NOT NULL
)
SELECT lake, stage, extracted_date,
    count(*) AS objects, sum(size_bytes) AS bytes,
    count(*) FILTER (WHERE NOT temp AND CASE WHEN stage = 'raw' THEN suffix(rest, '.json') ELSE suffix(rest, '.parquet') END) AS data_files,
    count(*) FILTER (WHERE temp) AS leftovers,
    bool_or(rest = '_SUCCESS') AS committed,
    count(DISTINCT CASE WHEN contains(rest, '/') AND starts_with(split_part(rest, '/', 1), 'neighborhood=') THEN split_part(rest, '/', 1) END) AS partitions,
    max(last_modified) AS last_modified
FROM t
GROUP BY lake, stage, extracted_date

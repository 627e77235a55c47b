-- Per lake and expected monthly date: processed Parquet files, bytes, commit marker, ready.
WITH lakes AS (
    SELECT DISTINCT regexp_extract(object_uri, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1) AS lake
    FROM lake_objects
),
exp AS (
    SELECT lake, d::DATE AS extracted_date
    FROM lakes, generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS g(d)
    WHERE lake <> ''
),
f AS (
    SELECT e.lake, e.extracted_date,
        count(o.object_uri) FILTER (WHERE suffix(o.object_uri, '.parquet') AND NOT contains(o.object_uri, '/_temporary/')) AS parquet_files,
        coalesce(sum(o.size_bytes) FILTER (WHERE suffix(o.object_uri, '.parquet') AND NOT contains(o.object_uri, '/_temporary/')), 0) AS parquet_bytes,
        coalesce(bool_or(o.object_uri = e.lake || '/processed/extracted_date=' || strftime(e.extracted_date, '%Y-%m-%d') || '/_SUCCESS'), false) AS committed
    FROM exp e LEFT JOIN lake_objects o
        ON starts_with(o.object_uri, e.lake || '/processed/extracted_date=' || strftime(e.extracted_date, '%Y-%m-%d') || '/')
    GROUP BY e.lake, e.extracted_date
)
SELECT lake, extracted_date, parquet_files, parquet_bytes::BIGINT AS parquet_bytes, committed, parquet_files >= 1 AS ready
FROM f

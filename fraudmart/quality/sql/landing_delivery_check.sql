WITH named AS (
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder,
           split_part(file_path, '/', -1) AS name, octet_length(content) AS size_bytes
    FROM landing_files
),
landed AS (
    SELECT folder, regexp_replace(name, '_\d.*', '') AS feed, size_bytes,
           try_strptime(regexp_extract(name, '\d+'), '%d%m%Y')::DATE AS batch_date
    FROM named
    WHERE regexp_full_match(
        name, 'transactions_\d{8}\.txt|(terminals|passport_blacklist)_\d{8}\.xlsx'
    ) AND batch_date IS NOT NULL
),
expected AS (
    SELECT *, unnest(['transactions', 'terminals', 'passport_blacklist']) AS feed
    FROM (
        SELECT folder, unnest((
            SELECT generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY) FROM landed
        ))::DATE AS batch_date
        FROM (SELECT DISTINCT folder FROM landed)
    )
)
SELECT folder, batch_date, feed, size_bytes IS NOT NULL AS delivered, size_bytes,
       bool_and(size_bytes IS NOT NULL) OVER (PARTITION BY batch_date) AS day_complete,
       bool_and(size_bytes IS NOT NULL) OVER (ORDER BY batch_date) AS in_sequence
FROM expected LEFT JOIN landed USING (folder, batch_date, feed)

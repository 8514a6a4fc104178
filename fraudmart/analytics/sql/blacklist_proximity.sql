-- No shortest walk is longer than its ring is large.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM {client_links} JOIN {identity_rings} USING (client_id)
),
walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_client FROM {listed_clients}
    UNION
    SELECT linked_id, hops + 1, nearest_client FROM walks JOIN links USING (client_id)
    WHERE hops < ring_size
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest_client) = 1

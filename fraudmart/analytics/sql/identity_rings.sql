WITH RECURSIVE links AS MATERIALIZED {client_links},
reach AS (
    SELECT client_id, linked_id FROM links
    UNION
    SELECT r.client_id, l.linked_id FROM reach r JOIN links l ON l.client_id = r.linked_id
)
SELECT client_id, min(linked_id) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (linked_id IN {listed_clients}) AS blacklisted_members
FROM reach
GROUP BY client_id

WITH RECURSIVE used AS MATERIALIZED (
    SELECT ['card', card_num] AS card, ['terminal', terminal] AS place, is_fraud
    FROM {transactions} LEFT JOIN {verdicts} USING (transaction_id)
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL
),
seeds AS (SELECT DISTINCT card FROM used WHERE is_fraud),
links AS MATERIALIZED (
    SELECT card AS node, place AS neighbour FROM used UNION SELECT place, card FROM used
),
nodes AS MATERIALIZED (
    SELECT node, count(*) AS degree,
           if(node IN (FROM seeds), 1 / (SELECT count(*) FROM seeds), 0) AS start
    FROM links
    GROUP BY node
),
scores AS (
    SELECT 0 AS iteration, node, degree, start AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, n.node, n.degree, 0.15 * n.start + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN links l USING (node) JOIN nodes n ON n.node = l.neighbour
    WHERE iteration < 10
    GROUP BY iteration, n.node, n.degree, n.start
)
SELECT node[1] AS node_type, node[2] AS node_id, score FROM scores WHERE iteration = 10

WITH spending AS (SELECT * FROM dated WHERE oper_result = 'SUCCESS' AND amount > 0),
baselines AS (
    SELECT d.card_num, d.day, count(*) AS baseline_count,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS baseline_median
    FROM (SELECT DISTINCT card_num, day FROM spending) d
    JOIN spending s ON s.card_num = d.card_num AND d.day - s.day BETWEEN 1 AND 7
    GROUP BY d.card_num, d.day
)
SELECT transaction_id, card_num, transaction_date, amount, baseline_count, baseline_median
FROM spending JOIN baselines USING (card_num, day)
WHERE baseline_count >= 5 AND amount::DECIMAL(28, 2) >= 10 * baseline_median::DECIMAL(28, 2)

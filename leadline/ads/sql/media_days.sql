-- Spend and conversations per ad and day.
-- uses: listed_spend
SELECT tenant, source_id, date AS day,
    coalesce(sum(total_spent), 0)::DECIMAL(28,2) AS exact_spend,
    round(exact_spend)::BIGINT AS spend,
    coalesce(sum(started_messages), 0)::BIGINT AS conversations
FROM listed_spend
WHERE date IS NOT NULL
GROUP BY tenant, source_id, date

-- The newest change to each deal.
SELECT * FROM deal_updates
QUALIFY row_number() OVER (
    PARTITION BY tenant, deal_id ORDER BY updated_at DESC, update_id DESC
) = 1

-- The deal rows once every change has been applied.
-- uses: latest_updates
SELECT * FROM deals ANTI JOIN latest_updates USING (tenant, deal_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at, deleted) FROM latest_updates WHERE NOT deleted

-- Every version of each deal, with the time in which it held.
-- uses: most_advanced_deals
WITH events AS (
    SELECT *, false AS deleted FROM most_advanced_deals
    UNION ALL BY NAME
    SELECT * FROM deal_updates
    QUALIFY row_number() OVER (PARTITION BY tenant, deal_id, updated_at ORDER BY update_id DESC) = 1
), states AS (
    SELECT *, CASE WHEN NOT deleted THEN json_array(
        customer_id, created_at, customer_appointment_date, customer_appointment_status_id,
        converted_at, total_price::VARCHAR, employee_name, source_id, click_id, deal_origin_name
    ) END AS state
    FROM events
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY tenant, deal_id ORDER BY updated_at NULLS FIRST)
)
SELECT * EXCLUDE (deleted, update_id, updated_at, state),
    (count(state) OVER in_time)::INT AS version, update_id, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to
FROM effective
WINDOW in_time AS (PARTITION BY tenant, deal_id ORDER BY updated_at NULLS FIRST)
QUALIFY NOT deleted

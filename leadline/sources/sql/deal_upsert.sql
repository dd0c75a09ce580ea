-- The most advanced row of each deal that exists after all changes.
-- uses: updated_deals
SELECT * FROM updated_deals
QUALIFY row_number() OVER (
    PARTITION BY tenant, deal_id
    ORDER BY converted_at DESC, customer_appointment_date DESC, customer_id DESC, created_at DESC,
        customer_appointment_status_id DESC, total_price DESC, employee_name DESC, source_id DESC,
        click_id DESC, deal_origin_name DESC
) = 1

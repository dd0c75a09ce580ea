-- Booked leads per month, by what the lead and the calendar say about attendance.
-- uses: quote_visits
SELECT tenant, date_trunc('month', customer_appointment_date)::DATE AS month,
    count(*) AS booked,
    count(*) FILTER (on_calendar IS NULL) AS no_visit,
    count(*) FILTER (on_lead AND on_calendar) AS both_attended,
    count(*) FILTER (on_lead AND NOT on_calendar) AS lead_only,
    count(*) FILTER (NOT on_lead AND on_calendar) AS calendar_only,
    count(*) FILTER (NOT on_lead AND NOT on_calendar) AS neither
FROM (
    SELECT *, coalesce(customer_appointment_status_id = 5, false) AS on_lead, (
        SELECT bool_or(coalesce(status_id = 5, false)) FROM quote_visits v
        WHERE v.tenant = d.tenant AND v.customer_id = d.customer_id
            AND v.day = d.customer_appointment_date::DATE
    ) AS on_calendar
    FROM deals d
    WHERE customer_appointment_date IS NOT NULL
)
GROUP BY ALL

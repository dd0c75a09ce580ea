-- Each account's monthly cohorts of new customers, with their orders so far against its spend.
-- uses: ad_dimension, valid_orders
WITH first_leads AS (
    SELECT * FROM deals
    WHERE customer_id IS NOT NULL AND created_at::DATE <= '2026-07-21'
    QUALIFY row_number() OVER (
        PARTITION BY tenant, customer_id ORDER BY created_at, deal_id, source_id NULLS LAST) = 1
), members AS (
    SELECT tenant, account_id, date_trunc('month', created_at)::DATE AS cohort_month, customer_id,
        created_at AS acquired_at
    FROM first_leads JOIN ad_dimension USING (tenant, source_id)
), ages AS (
    SELECT tenant, account_id, make_date(2026, number, 1) AS cohort_month,
        unnest(range(8 - number))::INT AS age_months
    FROM ad_accounts, range(1, 8) AS months(number)
), spent AS (
    SELECT tenant, account_id, date_trunc('month', date)::DATE AS cohort_month,
        sum(total_spent) AS total_spent
    FROM ad_spend WHERE date <= '2026-07-21' GROUP BY ALL
), cohorts AS (
    SELECT ages.tenant, account_id, cohort_month, age_months,
        count(DISTINCT members.customer_id) AS customers,
        coalesce(max(total_spent), 0)::DECIMAL(28,2) AS spend,
        count(DISTINCT bought.customer_id) AS buyers,
        coalesce(sum(bought.total_price), 0)::DECIMAL(28,2) AS revenue
    FROM ages
    LEFT JOIN spent USING (tenant, account_id, cohort_month)
    LEFT JOIN members USING (tenant, account_id, cohort_month)
    LEFT JOIN valid_orders AS bought
        ON bought.tenant = ages.tenant AND bought.customer_id = members.customer_id
        AND bought.created_at >= acquired_at AND bought.created_at::DATE <= '2026-07-21'
        AND bought.created_at < cohort_month + to_months(age_months + 1)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN spend > 0 AND buyers > 0 THEN spend::DOUBLE / buyers END AS cost_per_buyer,
    CASE WHEN spend > 0 THEN revenue::DOUBLE / spend::DOUBLE END AS payback
FROM cohorts

-- Every failed week-on-week check up to the tenant's latest lead.
-- uses: weekly_coverage, coverage_days
SELECT tenant, run_date, current_pct, previous_pct
FROM weekly_coverage
JOIN (SELECT tenant, max(day) AS latest FROM coverage_days GROUP BY ALL) USING (tenant)
WHERE regressed AND run_date <= latest

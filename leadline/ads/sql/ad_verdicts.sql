-- Each active ad's verdict.
-- uses: judged_ads
SELECT tenant, source_id, rule, verdict, action, NOT calibrated AS directional FROM judged_ads

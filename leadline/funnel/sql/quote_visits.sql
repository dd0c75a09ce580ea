-- Quote visits with their product, and whether they are evaluations.
SELECT *, start_date::DATE AS day,
    CASE
        WHEN contains(lower(service_name), 'lentes') THEN 'Lentes'
        WHEN contains(lower(service_name), 'protocolo') THEN 'Protocolo'
        WHEN contains(lower(service_name), 'harmoniza') THEN 'HOF'
        WHEN contains(lower(service_name), 'implant') THEN 'Implante'
    END AS product,
    regexp_matches(lower(service_name), 'avali.*(lentes|protocolo|harmoniz|implant)', 's')
        AS is_evaluation
FROM appointments
WHERE service_budget

-- Every lead with its day, whether it is tracked, and the cause if it is not.
SELECT *, created_at::DATE AS day, coalesce(source_id, click_id) IS NOT NULL AS tracked,
    CASE
        WHEN tracked THEN NULL
        WHEN deal_origin_name IS NULL THEN 'Sem origem no CRM (integração números)'
        ELSE coalesce(known_cause, 'Instagram/Direct — sem integração')
    END AS cause
FROM deals
LEFT JOIN (VALUES
    -- Lead origins, and the cause of lost tracking that each points to.
    ('Instagram Orgânico', 'Orgânico / não-Meta (esperado)'),
    ('Whatsapp Orgânico', 'Orgânico / não-Meta (esperado)'),
    ('Facebook Orgânico', 'Orgânico / não-Meta (esperado)'),
    ('Indicação', 'Orgânico / não-Meta (esperado)'),
    ('Outros', 'Orgânico / não-Meta (esperado)'),
    ('Google Tráfego Pago', 'Orgânico / não-Meta (esperado)'),
    ('Facebook Tráfego Pago', 'Cadastro — parâmetro perdido'),
    ('Whatsapp Tráfego Pago', 'WhatsApp CTWA — clique não repassado')
) AS causes(deal_origin_name, known_cause) USING (deal_origin_name)

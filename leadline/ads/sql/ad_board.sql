-- The default board by ad, with how urgent each verdict is.
-- uses: board_rows
SELECT *, pooled_funnel AS funnel_type,
    list_position(['vermelho', 'tracking', 'verde', 'amarelo', 'graca'], verdict) AS urgency
FROM board_rows
WHERE source_id IS NOT NULL

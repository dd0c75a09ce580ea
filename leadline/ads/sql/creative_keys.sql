-- The creative key of every ad name that has one.
SELECT ad_name, coalesce(
    nullif(regexp_extract(ad_name, '\[\p{Nd}{2,3}\]'), ''),
    nullif(left(regexp_replace(stem, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 40), '')
) AS creative_key
FROM (
    SELECT DISTINCT ad_name, regexp_replace(
        regexp_replace(ad_name, '\.(mp4|mov|jpg|png|jpeg)', '', 'gi'), 'c[óo]pia.*', '', 'is'
    ) AS stem
    FROM ad_spend
)
WHERE creative_key <> '(sem nome)'

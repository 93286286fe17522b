-- What the audit reports of a sound star.
WITH links AS (
    SELECT
        unnest(['dim_date', 'dim_time', 'dim_card', 'dim_location', 'dim_status']) AS dimension,
        unnest([date_sk, time_id, card_id, location_id, status_id]) AS member_id
    FROM gold_star
)
SELECT
    check_name[6:] AS dimension,
    observed AS members,
    count(member_id) AS linked_rows,
    count(links.dimension) - count(member_id) AS unlinked_rows,
    0::BIGINT AS dangling_rows,
    0::BIGINT AS mismatched_members,
    'ok' AS verdict
FROM gold_validation
LEFT JOIN links ON links.dimension = check_name[6:]
WHERE starts_with(check_name, 'rows_')
GROUP BY check_name, observed
HAVING observed + count(links.dimension) > 0

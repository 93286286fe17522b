SELECT * REPLACE (
    50000000 AS amount_ceiling,
    if(status_label = '0', 'Fail', status_label) AS status_label,
    if(city_label = 'Tehrn', 'Tehran', city_label) AS city_label
)
FROM typed_bronze

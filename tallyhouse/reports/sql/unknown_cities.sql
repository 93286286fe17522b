SELECT city_label AS city, count(*) AS row_count
FROM labelled(bronze_rows)
WHERE city_label NOT IN (
    'Ahvaz', 'Isfahan', 'Karaj', 'Mashhad', 'Nan', 'Qom', 'Shiraz', 'Tabriz', 'Tehran'
)
GROUP BY city_label

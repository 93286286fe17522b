SELECT s.* REPLACE (coalesce(final_label, city) AS city)
FROM silver_transactions s
LEFT JOIN followed_to_the_end(likely_city_typos) ON label = city

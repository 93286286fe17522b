SELECT * FROM ranked_cities(silver_without_city_typos)

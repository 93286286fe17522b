-- The rows with an invalid time, read again without padding and in both patterns.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(time, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            THEN try_strptime(trim(time), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(time, ' *\d\d:\d\d \d{4}-\d\d-\d\d *')
            THEN try_strptime(trim(time), '%H:%M %Y-%m-%d')
    END AS happened_at
)
FROM typed_bronze
WHERE time <> '' AND happened_at IS NULL

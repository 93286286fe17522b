SELECT * REPLACE (strftime(purchase_date, '%Y-%m-%d') AS purchase_date) FROM ecom_reload

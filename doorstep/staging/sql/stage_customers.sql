-- Customers with repaired zips.
SELECT customer_id, customer_unique_id,
       repeat('0', 5 - length(zip)) || zip AS zip_code_prefix,
       customer_city AS city,
       customer_state AS state
FROM (SELECT *, regexp_replace(trim(customer_zip_code_prefix, ' '), '\.0$', '') AS zip
      FROM shop_customers)

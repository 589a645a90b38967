SELECT (row_number() OVER (ORDER BY sk_id_curr))::INT AS position, sk_id_curr::VARCHAR AS customer_id
FROM application_test
QUALIFY position <= 20

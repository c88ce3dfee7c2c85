-- What inserting each row of the customer file under a unique email does.
SELECT line_no, customer_id, email,
    CASE
        WHEN email IS NULL THEN 'rejected'
        WHEN email IN (SELECT email FROM current_customers) THEN 'existing'
        WHEN line_no > min(line_no) OVER (PARTITION BY email) THEN 'repeated'
        ELSE 'inserted'
    END AS action
FROM customers_raw

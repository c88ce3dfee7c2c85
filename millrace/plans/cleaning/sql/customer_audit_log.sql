-- Every value that the triage changed in a fixed row.
WITH pairs AS (
    SELECT line_no, triaged.customer_id, errors AS fixes,
        unnest(['email', 'age', 'phone']) AS column_name,
        unnest([original.email, original.age::TEXT, original.phone]) AS old_value,
        unnest([triaged.email, triaged.age::TEXT, triaged.phone]) AS new_value
    FROM customer_error_triage triaged
    JOIN customer_file original USING (line_no)
    WHERE status = 'fixed'
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value

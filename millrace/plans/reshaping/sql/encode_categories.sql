-- City and gender as positions among their sorted values, and gender as a one-hot vector.
WITH coded AS (
    SELECT line_no,
        if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city NULLS LAST) - 1)::INT AS city_code,
        if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender NULLS LAST) - 1)::INT
            AS gender_code,
        count(DISTINCT gender) OVER () AS genders
    FROM customers_raw
)
SELECT line_no, city_code, gender_code,
    list_transform(range(genders), lambda code: if(code = gender_code, 1, 0)) AS gender_one_hot
FROM coded

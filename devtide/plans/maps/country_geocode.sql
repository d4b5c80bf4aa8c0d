-- Users per stated country, with coordinates where the lookup has them.
WITH users AS (
    SELECT * FROM qa_users QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
stated AS (
    SELECT trim(string_split(location, ',')[-1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
               AS country
    FROM users
)
SELECT country, count(*) AS developers, lat, lng
FROM stated LEFT JOIN countries USING (country) WHERE country <> '' GROUP BY ALL

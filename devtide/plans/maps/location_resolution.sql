-- Each location's country: as stated, or as most of those who name the same city state it.
WITH people AS (
    (SELECT location FROM qa_users QUALIFY seq = max(seq) OVER (PARTITION BY id))
    UNION ALL
    (SELECT location FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id))
),
locations AS (
    SELECT location, count(*) AS developers,
           [lower(trim(part, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
            FOR part IN string_split(location, ',')] AS parts
    FROM people WHERE location IS NOT NULL GROUP BY location
),
stated AS (
    SELECT *, (SELECT min(country) FROM countries WHERE lower(country) = parts[-1]) AS country FROM locations
),
cities AS (
    SELECT parts[1] AS city, country FROM stated
    WHERE len(parts) > 1 AND parts[1] <> '' AND country IS NOT NULL
    GROUP BY city, country QUALIFY 2 * sum(developers) > sum(sum(developers)) OVER (PARTITION BY city)
)
SELECT location, developers, coalesce(s.country, c.country) AS country,
       CASE WHEN s.country IS NOT NULL THEN 'stated' WHEN c.country IS NOT NULL THEN 'by_city'
            ELSE 'unresolved' END AS method
FROM stated s LEFT JOIN cities c ON parts = [city]

-- Developers per country in the opening view, relative to the largest.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
placed AS (
    SELECT id, min(country) AS country
    FROM profiles JOIN countries ON lower(country) = lower(
        trim(string_split(location, ',')[-1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
    GROUP BY id
),
pixels AS (
    SELECT *, 1024 * (lng + 180) / 360 AS x,
           1024 * (1 - ln(tan(pi() / 4 + greatest(least(lat, 85.0511287798), -85.0511287798) * pi() / 360)) / pi()) / 2
               AS y
    FROM countries WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
visible AS (
    SELECT * FROM pixels
    WHERE abs(x - 512) <= 440 AND abs(y - 1024 * (1 - ln(tan(pi() / 4 + 20 * pi() / 360)) / pi()) / 2) <= 290
)
SELECT country, lat, lng, x, y, count(*) AS developers, greatest(count(*) / max(count(*)) OVER (), 0.05) AS intensity
FROM visible JOIN placed USING (country) GROUP BY country, lat, lng, x, y

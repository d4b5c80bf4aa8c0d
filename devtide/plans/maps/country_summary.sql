-- Developers and the three leading languages per country.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
uses AS (
    SELECT DISTINCT profile_id, repo.language FROM repos WHERE repo.language IS NOT NULL
),
placed AS (
    SELECT id, min(country) AS country
    FROM profiles JOIN countries ON lower(country) = lower(
        trim(string_split(location, ',')[-1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
    GROUP BY id
),
ranked AS (
    SELECT country, language, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, language) AS place
    FROM placed JOIN uses ON id = profile_id GROUP BY country, language
),
leaders AS (
    SELECT country, string_agg(language, ';' ORDER BY place) AS names FROM ranked WHERE place <= 3 GROUP BY country
)
SELECT country, count(*) AS developers, coalesce(names, '') AS languages
FROM placed LEFT JOIN leaders USING (country) GROUP BY ALL

-- Developers who started an original repository, per country, year and language.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
originals AS (
    SELECT profile_id, repo.id AS repo_id, repo.language,
           year(try_cast(regexp_extract(repo.created_at, '^\d{4}-\d\d-\d\d') AS DATE))::INTEGER AS created_year
    FROM repos
    WHERE repo.id IS NOT NULL AND repo.language IS NOT NULL AND repo.fork IS NOT TRUE AND created_year > 0
),
placed AS (
    SELECT id, min(country) AS country
    FROM profiles JOIN countries ON lower(country) = lower(
        trim(string_split(location, ',')[-1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
    GROUP BY id
)
SELECT country, created_year, language, count(DISTINCT id) AS developers,
       developers / sum(developers) OVER (PARTITION BY country, created_year) AS country_share
FROM originals JOIN placed ON id = profile_id GROUP BY country, created_year, language

-- Moves between the main languages of a developer's consecutive active years.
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
mains AS (
    SELECT profile_id, created_year, language FROM originals GROUP BY profile_id, created_year, language
    QUALIFY row_number() OVER (
        PARTITION BY profile_id, created_year ORDER BY count(DISTINCT repo_id) DESC, language
    ) = 1
),
moves AS (
    SELECT created_year AS to_year, lag(language) OVER (PARTITION BY profile_id ORDER BY created_year) AS from_language,
           language AS to_language
    FROM mains
)
SELECT *, count(*) AS developers, count(*) / sum(count(*)) OVER (PARTITION BY to_year, from_language) AS move_share
FROM moves WHERE from_language IS NOT NULL GROUP BY to_year, from_language, to_language

-- The ten most starred original repositories of each language.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
originals AS (
    SELECT repo.language, repo.id AS repo_id, min(repo.full_name) AS full_name, max(repo.stargazers_count) AS stars
    FROM repos
    WHERE repo.id IS NOT NULL AND repo.language IS NOT NULL AND repo.stargazers_count IS NOT NULL
      AND repo.fork IS NOT TRUE
    GROUP BY ALL
)
SELECT language, (row_number() OVER (PARTITION BY language ORDER BY stars DESC, repo_id))::INTEGER AS place,
       repo_id, full_name, stars
FROM originals QUALIFY place <= 10

-- The pairs of languages that developers use together.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
uses AS (
    SELECT DISTINCT profile_id, repo.language FROM repos WHERE repo.language IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY language) AS users FROM uses
)
SELECT a.language AS language_a, b.language AS language_b, count(*) AS developers,
       count(*) / (a.users + b.users - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT profile_id) FROM uses) / (a.users * b.users) AS lift
FROM counted a JOIN counted b ON a.profile_id = b.profile_id AND a.language < b.language
GROUP BY a.language, b.language, a.users, b.users

-- Repositories by language and licence, with subtotals and a total.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
distinct_repos AS (
    SELECT DISTINCT repo.* FROM repos WHERE repo.id IS NOT NULL
)
SELECT ['both', 'language', 'license', 'all'][grouping(language, license) + 1] AS grouped_by, language, license,
       count(*) AS repos, count(*) FILTER (fork) AS forks, sum(coalesce(stargazers_count, 0))::BIGINT AS stars,
       median(size::DOUBLE) AS median_size
FROM distinct_repos GROUP BY CUBE (language, license) HAVING count(*) > 0

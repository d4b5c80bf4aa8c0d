-- The product-limit estimate of how long each language's original repositories are pushed to.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
entries AS (
    SELECT repo.id, repo.language,
           try_cast(regexp_extract(repo.created_at, '^\d{4}-\d\d-\d\d') AS DATE) AS created,
           try_cast(regexp_extract(repo.pushed_at, '^\d{4}-\d\d-\d\d') AS DATE) AS pushed
    FROM (SELECT unnest(repo_list) AS repo FROM profiles)
    WHERE repo.id IS NOT NULL AND repo.language IS NOT NULL AND repo.fork IS NOT TRUE
      AND year(created) > 0 AND pushed >= created
),
repos AS (
    SELECT language, (max(pushed) - min(created))::INTEGER AS age_days,
           max(max(pushed)) OVER () - max(pushed) > 365 AS quiet
    FROM entries GROUP BY language, id
),
ages AS (
    SELECT language, age_days, (sum(count(*)) OVER (PARTITION BY language ORDER BY age_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (quiet) AS abandoned, count(*) FILTER (NOT quiet) AS still_active
    FROM repos GROUP BY language, age_days
)
SELECT *, product(1 - abandoned / at_risk) OVER (PARTITION BY language ORDER BY age_days) AS survival FROM ages

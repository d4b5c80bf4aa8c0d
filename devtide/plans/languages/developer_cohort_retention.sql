-- The share of each year's new developers that commits in each later year.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
entries AS (
    SELECT id AS profile_id, unnest(commit_list) AS entry FROM profiles
),
cohorts AS (
    SELECT id AS profile_id,
           year(try_cast(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE))::INTEGER AS cohort_year
    FROM profiles
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size FROM cohorts WHERE cohort_year > 0
),
activity AS (
    SELECT DISTINCT profile_id,
           year(try_cast(regexp_extract(entry.commit_at, '^\d{4}-\d\d-\d\d') AS DATE))::INTEGER AS active_year
    FROM entries
)
SELECT cohort_year, active_year, cohort_size, count(*) AS active_developers, count(*) / cohort_size AS retention
FROM sized JOIN activity USING (profile_id)
WHERE active_year >= cohort_year GROUP BY cohort_year, active_year, cohort_size

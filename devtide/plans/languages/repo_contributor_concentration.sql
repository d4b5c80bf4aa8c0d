-- Each repository's top author, and the fewest authors who made over half of it.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
entries AS (
    SELECT id AS profile_id, unnest(commit_list) AS entry FROM profiles
),
commits AS (
    SELECT DISTINCT entry.repo_id, entry.author_id, entry.commit_at, entry.message FROM entries
),
authors AS (
    SELECT repo_id, author_id, count(*) AS n FROM commits
    WHERE repo_id IS NOT NULL AND author_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(n) OVER best_first AS so_far,
           (sum(n) OVER (PARTITION BY repo_id))::BIGINT AS total
    FROM authors WINDOW best_first AS (PARTITION BY repo_id ORDER BY n DESC, author_id)
)
SELECT repo_id, total AS commits, count(*) AS authors, arg_min(author_id, place) AS top_author_id,
       max(n) / total AS top_share, min(place) FILTER (2 * so_far > total) AS core_authors
FROM ranked GROUP BY repo_id, total

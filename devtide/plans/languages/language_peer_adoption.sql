-- Every candidate of every language and year, grouped by how many of those they follow adopted it earlier.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
follows AS (
    SELECT id::VARCHAR AS follower, unnest(following_list) AS followed FROM profiles
    UNION
    SELECT unnest(follower_list), id::VARCHAR FROM profiles
),
originals AS (
    SELECT node, repo.language,
           year(try_cast(regexp_extract(repo.created_at, '^\d{4}-\d\d-\d\d') AS DATE))::INTEGER AS created_year
    FROM (SELECT id::VARCHAR AS node, unnest(repo_list) AS repo FROM profiles)
    WHERE repo.language IS NOT NULL AND repo.fork IS NOT TRUE AND created_year > 0
),
adoptions AS (
    SELECT node, language, min(created_year) AS adoption_year FROM originals GROUP BY ALL
),
candidates AS (
    SELECT o.language, o.adoption_year, own.adoption_year = o.adoption_year AS adopts,
           (SELECT count(*) FROM follows JOIN adoptions peer ON peer.node = followed
            WHERE follower = n.node AND peer.language = o.language AND peer.adoption_year < o.adoption_year) AS peers
    FROM (SELECT DISTINCT language, adoption_year FROM adoptions) o
    JOIN (SELECT node, min(adoption_year) AS first_year FROM adoptions GROUP BY node) n ON first_year < o.adoption_year
    LEFT JOIN adoptions own ON own.node = n.node AND own.language = o.language
    WHERE own.adoption_year IS NULL OR own.adoption_year >= o.adoption_year
)
SELECT language, adoption_year, peers, count(*) AS candidates, count(*) FILTER (adopts) AS adopters,
       count(*) FILTER (adopts) / count(*) AS adoption_rate
FROM candidates GROUP BY ALL

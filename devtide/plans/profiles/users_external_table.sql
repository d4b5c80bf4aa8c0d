-- The flat users as CSV gives them back: only the text 'null' does not survive.
WITH flat AS (
    SELECT * REPLACE (
        CASE WHEN follower_list IS NOT NULL
             THEN coalesce(list_aggregate(follower_list, 'string_agg', ';'), '') END AS follower_list,
        CASE WHEN following_list IS NOT NULL
             THEN coalesce(list_aggregate(following_list, 'string_agg', ';'), '') END AS following_list,
        CASE WHEN commit_list IS NOT NULL
             THEN coalesce(list_aggregate([';' || c.committer_id FOR c IN commit_list], 'string_agg', ''), '')
        END AS commit_list,
        CASE WHEN repo_list IS NOT NULL
             THEN coalesce(list_aggregate([';' || r.owner_id FOR r IN repo_list], 'string_agg', ''), '')
        END AS repo_list
    )
    FROM dev_profiles
)
SELECT hirable, public_repos, is_suspicious, nullif(updated_at, 'null') AS updated_at, id,
       nullif(blog, 'null') AS blog, followers, nullif(location, 'null') AS location,
       nullif(follower_list, 'null') AS follower_list, nullif(type, 'null') AS type,
       nullif(commit_list, 'null') AS commit_list, nullif(bio, 'null') AS bio, commits,
       nullif(company, 'null') AS company, nullif(following_list, 'null') AS following_list, public_gists,
       nullif(name, 'null') AS name, nullif(created_at, 'null') AS created_at, nullif(email, 'null') AS email,
       following AS followings, nullif(login, 'null') AS login, nullif(repo_list, 'null') AS repo_list
FROM flat

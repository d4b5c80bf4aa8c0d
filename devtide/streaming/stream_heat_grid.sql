-- The heat cells of each language at zoom 2.
WITH weighted AS (
    SELECT *, coalesce(weight, 1) AS w FROM map_points WHERE w > 0 AND isfinite(w)
),
pixels AS (
    SELECT *, 1024 * (lng + 180) / 360 AS x,
           1024 * (1 - ln(tan(pi() / 4 + greatest(least(lat, 85.0511287798), -85.0511287798) * pi() / 360)) / pi()) / 2
               AS y
    FROM weighted WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
SELECT language, floor(x / 20)::BIGINT AS cell_x, floor(y / 20)::BIGINT AS cell_y, count(*) AS points,
       sum(w) AS weight_sum, least(sum(w) / 4096, 1) AS heat, max(record_ts) AS last_ts
FROM pixels GROUP BY ALL

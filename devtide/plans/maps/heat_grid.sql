-- The heat cells of every zoom, each projected on its own.
WITH weighted AS (
    SELECT *, coalesce(weight, 1) AS w FROM map_points WHERE w > 0 AND isfinite(w)
),
zooms AS (
    SELECT range::INTEGER AS zoom, 256 * 2 ** range AS size FROM range(20)
),
pixels AS (
    SELECT *, size * (lng + 180) / 360 AS x,
           size * (1 - ln(tan(pi() / 4 + greatest(least(lat, 85.0511287798), -85.0511287798) * pi() / 360)) / pi()) / 2
               AS y
    FROM weighted, zooms WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
SELECT zoom, floor(x / 20)::BIGINT AS cell_x, floor(y / 20)::BIGINT AS cell_y, count(*) AS points,
       floor(sum(w * x) / sum(w) + 0.5)::BIGINT AS pixel_x, floor(sum(w * y) / sum(w) + 0.5)::BIGINT AS pixel_y,
       sum(w) / 2 ** least(19 - zoom, 12) AS weight_sum, least(weight_sum, 1) AS heat
FROM pixels GROUP BY zoom, cell_x, cell_y

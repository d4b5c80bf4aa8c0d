-- The heat cells of the opening view, relative to the hottest.
WITH weighted AS (
    SELECT *, coalesce(weight, 1) AS w FROM map_points WHERE w > 0 AND isfinite(w)
),
pixels AS (
    SELECT *, 1024 * (lng + 180) / 360 AS x,
           1024 * (1 - ln(tan(pi() / 4 + greatest(least(lat, 85.0511287798), -85.0511287798) * pi() / 360)) / pi()) / 2
               AS y
    FROM weighted WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
visible AS (
    SELECT * FROM pixels
    WHERE abs(x - 512) <= 440 AND abs(y - 1024 * (1 - ln(tan(pi() / 4 + 20 * pi() / 360)) / pi()) / 2) <= 290
),
cells AS (
    SELECT floor(x / 20)::BIGINT AS cell_x, floor(y / 20)::BIGINT AS cell_y, least(sum(w) / 4096, 1) AS heat
    FROM visible GROUP BY ALL
)
SELECT *, greatest(heat / max(heat) OVER (), 0.05) AS intensity FROM cells

-- The points in the padded opening view.
WITH pixels AS (
    SELECT *, 1024 * (lng + 180) / 360 AS x,
           1024 * (1 - ln(tan(pi() / 4 + greatest(least(lat, 85.0511287798), -85.0511287798) * pi() / 360)) / pi()) / 2
               AS y
    FROM map_points WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
visible AS (
    SELECT * FROM pixels
    WHERE abs(x - 512) <= 440 AND abs(y - 1024 * (1 - ln(tan(pi() / 4 + 20 * pi() / 360)) / pi()) / 2) <= 290
)
SELECT point_id, lat, lng, weight, x, y FROM visible

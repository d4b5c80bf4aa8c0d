-- The grid clusters of every zoom, each projected on its own.
WITH labelled AS (
    SELECT *, (
        SELECT min(region_name) FROM region_boxes
        WHERE lat_low <= lat AND lat < lat_high AND lng_low <= lng AND lng < lng_high
    ) AS region
    FROM map_points
),
zooms AS (
    SELECT range::INTEGER AS zoom, 256 * 2 ** range AS size FROM range(20)
),
pixels AS (
    SELECT *, size * (lng + 180) / 360 AS x,
           size * (1 - ln(tan(pi() / 4 + greatest(least(lat, 85.0511287798), -85.0511287798) * pi() / 360)) / pi()) / 2
               AS y
    FROM labelled, zooms WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
celled AS (
    SELECT *, floor(x / 80)::BIGINT AS cell_x, floor(y / 80)::BIGINT AS cell_y FROM pixels
),
counted AS (
    SELECT *, count(region) OVER (PARTITION BY zoom, cell_x, cell_y, region) AS in_region,
           count(language) OVER (PARTITION BY zoom, cell_x, cell_y, language) AS in_language
    FROM celled
)
SELECT zoom, cell_x, cell_y, count(*) AS markers, avg(lat) AS lat, avg(lng) AS lng,
       first(region ORDER BY in_region DESC, region) AS top_region,
       first(language ORDER BY in_language DESC, language) AS top_language
FROM counted GROUP BY zoom, cell_x, cell_y

-- Each point with each box that contains it.
SELECT point_id, lat, lng, language, region_name
FROM map_points LEFT JOIN region_boxes ON lat_low <= lat AND lat < lat_high AND lng_low <= lng AND lng < lng_high

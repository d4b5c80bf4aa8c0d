"""Tests for the invariants of radius-based marker clustering."""

import numpy as np
import pytest

from devtide.plans.maps.radius_clusters import marker_radius_clusters
from tests.support import make_timestamp, read_table_rows, write_tables


def project_to_pixels(lat, lng, zoom):
    map_size = 256 * 2**zoom
    mercator_y = np.log(
        np.tan(np.pi / 4 + np.radians(np.clip(lat, -85.0511287798, 85.0511287798)) / 2)
    )
    return np.column_stack(
        [map_size * (lng + 180) / 360, map_size * (1 - mercator_y / np.pi) / 2]
    )


def pairwise_distances(a, b):
    return np.linalg.norm(a[:, None] - b, axis=2)


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write points dense enough that candidate anchors conflict across many tiles at some zoom levels."""
    coordinates = np.random.default_rng(0).uniform(-0.2, 0.2, (3000, 2)).tolist()
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        map_points=[{"lat": lat, "lng": lng} for lat, lng in coordinates],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "dense_dir"])
def test_clusters_satisfy_count_separation_and_hierarchy_invariants(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    coordinates = np.array(
        [(row["lat"], row["lng"]) for row in read_table_rows(data_dir, "map_points")],
        dtype=float,
    )
    coordinates = coordinates[
        (abs(coordinates[:, 0]) <= 90) & (abs(coordinates[:, 1]) <= 180)
    ]
    clusters_pdf = (
        marker_radius_clusters(spark, data_dir)
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )
    layers = dict(list(clusters_pdf.groupby("zoom")))
    assert list(layers) == list(range(20))

    for zoom, layer in layers.items():
        assert layer["markers"].sum() == len(coordinates)
        assert np.average(layer["lng"], weights=layer["markers"]) == pytest.approx(
            coordinates[:, 1].mean()
        )
        anchors = project_to_pixels(layer["anchor_lat"], layer["anchor_lng"], zoom)
        assert (pairwise_distances(anchors, anchors) <= 79.99).sum() == len(layer)
        if zoom == 0:
            continue
        parent_counts = layers[zoom - 1].set_index("cluster_id")["markers"]
        assert (
            layer.groupby("parent_id")["markers"].sum().to_dict()
            == parent_counts.to_dict()
        )
        parents = layers[zoom - 1].set_index("cluster_id").loc[layer["parent_id"]]
        parent_anchors = project_to_pixels(
            parents["anchor_lat"], parents["anchor_lng"], zoom - 1
        )
        assert np.linalg.norm(anchors / 2 - parent_anchors, axis=1).max() <= 80.01


@pytest.mark.parametrize("apart, merged_from", [(79, 10), (81, 9)])
def test_markers_merge_by_distance_across_prime_meridian(
    spark, tmp_path, apart, merged_from
):
    lng_offset = apart / 2 * 360 / (256 * 2**10)
    points = [
        {"point_id": 1, "record_ts": make_timestamp(), "lat": 0.0, "lng": lng}
        for lng in (-lng_offset, lng_offset)
    ]
    clusters = marker_radius_clusters(
        spark, write_tables(tmp_path, map_points=points)
    ).collect()
    assert {row.zoom for row in clusters if row.markers == 2} == set(
        range(merged_from + 1)
    )

"""Tests comparing graph queries with in-memory reference implementations."""

from collections import Counter
from itertools import permutations

import numpy as np

from devtide.plans.graphs.ecosystems import tag_communities
from devtide.plans.graphs.follows import (
    follow_components,
    follower_pagerank,
    language_follow_distance,
)
from tests.plain_python import (
    connected_components,
    shortest_path_lengths,
    build_follow_graph,
    get_repos_with_language,
)
from tests.support import assert_same_rows, get_latest_rows_by_id, split_tags


def count_tag_cooccurrences(data_dir):
    questions = [
        post
        for post in get_latest_rows_by_id(data_dir, "qa_posts").values()
        if post["post_type_id"] == 1
    ]
    tag_sets = [set(split_tags(question["tags"])) for question in questions]
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    return tag_counts, Counter(
        pair for tags in tag_sets for pair in permutations(tags, 2)
    )


def test_pagerank_matches_linear_system_solution(spark, data_dir):
    profiles, edges = build_follow_graph(data_dir)
    index_by_id = {id_: i for i, id_ in enumerate(profiles)}
    n = len(index_by_id)
    adjacency = np.zeros((n, n))
    for follower, followed in edges:
        adjacency[index_by_id[followed], index_by_id[follower]] = 1
    in_degree = adjacency.sum(axis=1)
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / n
    )
    scores = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n))

    expected = [
        (id_, int(in_degree[i]), int(out_degree[i]), float(scores[i]))
        for id_, i in index_by_id.items()
    ]
    assert_same_rows(follower_pagerank(spark, data_dir), expected, tolerance=1e-8)


def test_connected_components_match_reference(spark, data_dir):
    expected = [
        (id_, min(members), len(members))
        for id_, members in connected_components(*build_follow_graph(data_dir)).items()
    ]
    assert_same_rows(follow_components(spark, data_dir), expected)


def test_follow_distances_match_shortest_paths_per_language(spark, data_dir):
    profiles, edges = build_follow_graph(data_dir)
    developer_languages = {
        (id_, repo["language"])
        for id_, profile in profiles.items()
        for repo in get_repos_with_language(profile)
    }
    reversed_edges = {(followed, follower) for follower, followed in edges}
    expected = []
    for language in {language for _, language in developer_languages}:
        distances = shortest_path_lengths(
            {
                id_
                for id_, repo_language in developer_languages
                if repo_language == language
            },
            reversed_edges,
        )
        expected += [
            (language, *distance_and_count)
            for distance_and_count in Counter(map(distances.get, profiles)).items()
        ]
    assert_same_rows(language_follow_distance(spark, data_dir), expected)


def test_communities_are_within_one_component_and_labelled_by_min_tag(spark, data_dir):
    tag_counts, edge_weights = count_tag_cooccurrences(data_dir)
    components = connected_components(tag_counts, set(edge_weights))
    rows = tag_communities(spark, data_dir).collect()
    assert_same_rows([(row.tag, row.questions) for row in rows], tag_counts.items())
    for row in rows:
        members = {other.tag for other in rows if other.community == row.community}
        assert (row.community, row.community_size) == (min(members), len(members))
        assert members <= components[row.tag]


def test_communities_have_high_modularity(spark, large_dir):
    _, edge_weights = count_tag_cooccurrences(large_dir)
    community_by_tag = {
        row.tag: row.community for row in tag_communities(spark, large_dir).collect()
    }
    total_weight = sum(edge_weights.values())
    volumes = Counter()
    for (tag, _), weight in edge_weights.items():
        volumes[community_by_tag[tag]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in edge_weights.items()
        if community_by_tag[src] == community_by_tag[dst]
    )
    assert (
        internal_weight / total_weight
        - sum((volume / total_weight) ** 2 for volume in volumes.values())
        >= 0.3
    )

"""Row-by-row reference implementations of the parsers and the follow graph, built on the standard library."""

import json
import re
from xml.etree import ElementTree

from pyspark.sql.types import ArrayType, StructType

from devtide.schemas import BOOL, LONG, PROFILE, TEXT, attribute_name
from tests.support import get_latest_rows_by_id, read_table_rows


def read_xml_records(
    data_dir: str, table: str, schema: StructType
) -> dict[int, dict | None]:
    """Return parsed XML records keyed by line number, with None for malformed records."""
    lines = (
        row
        for row in read_table_rows(data_dir, table)
        if row["line"].lstrip().startswith("<row")
    )
    return {row["line_no"]: _parse_xml_record(row["line"], schema) for row in lines}


def _parse_xml_record(line, schema):
    try:
        attributes = ElementTree.fromstring(line.strip()).attrib
    except ElementTree.ParseError:
        return None
    raw_values = {
        field.name: attributes.get(attribute_name(field.name)) for field in schema
    }
    return {
        name: _parse_long(text) if schema[name].dataType == LONG else text
        for name, text in raw_values.items()
    }


def _parse_long(text):
    return (
        int(text)
        if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def read_crawled_profiles(data_dir: str) -> dict[int, dict | None]:
    """Return parsed profiles from the recrawl keyed by line number, with None for malformed lines."""
    return {
        row["line_no"]: _parse_profile(row["line"])
        for row in read_table_rows(data_dir, "profile_lines")
    }


def _parse_profile(line):
    try:
        return _coerce_to_type(json.loads(line), PROFILE)
    except ValueError:
        return None


def _coerce_to_type(value, data_type):
    if value is None:
        return None
    if data_type == TEXT:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_coerce_to_type(item, data_type.elementType) for item in value]
    if (data_type, type(value)) in ((BOOL, bool), (LONG, int)):
        return value
    raise ValueError(f"{value!r} is no {data_type}")


def build_follow_graph(data_dir: str) -> tuple[dict[int, dict], set[tuple[int, int]]]:
    """Return the latest profiles keyed by id and the (follower, followed) edges between them."""
    profiles = get_latest_rows_by_id(data_dir, "dev_profiles")
    ids = {str(id_): id_ for id_ in profiles}
    edges = set()
    for id_, profile in profiles.items():
        edges |= {
            (id_, ids[item]) for item in profile["following_list"] or [] if item in ids
        }
        edges |= {
            (ids[item], id_) for item in profile["follower_list"] or [] if item in ids
        }
    return profiles, {(src, dst) for src, dst in edges if src != dst}


def shortest_path_lengths(sources: set, edges: set[tuple]) -> dict:
    """Return the minimum hop count from any source to each reachable node, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    frontier, hops = set(sources), 0
    while frontier:
        frontier, hops = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }, hops + 1
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def connected_components(nodes, edges: set[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, ignoring edge direction."""
    undirected_edges = edges | {(dst, src) for src, dst in edges}
    components = {}
    for node in nodes:
        if node not in components:
            members = frozenset(shortest_path_lengths({node}, undirected_edges))
            components.update(dict.fromkeys(members, members))
    return components


def get_repos_with_language(profile: dict) -> list[dict]:
    """Return the profile's repositories that have a non-null language."""
    return [
        repo
        for repo in profile["repo_list"] or []
        if repo and repo["language"] is not None
    ]

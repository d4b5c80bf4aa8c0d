"""Detect licenses by matching text against templates with patience alignment."""

import math
import re
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.llm.batches import with_columns_from_text
from devtide.llm.license_templates import FAMILIES_BY_STRICTNESS, Template
from devtide.llm.patience import Pair, align

_WORD = re.compile(r"[^\W_]+")
# Words allowed per gap even in a short notice, to tolerate insertions such as "the terms and conditions of".
_MAX_GAP_WORDS = 9
# Shorter templates are fixed phrases whose words can co-occur by chance, so they get a tighter gap limit.
_NOTICE_WORDS = 5
_MATCHES_SCHEMA = "matches array<struct<license: string, family: string, coverage: double, start: long, end: long>>"


class _CompiledTemplate(NamedTuple):
    """A tokenized template. A match must align `needed` words, with at most `gap` words between consecutive ones."""

    template: Template
    words: list[str]
    places: dict[str, list[int]]
    key_words: frozenset[str]
    needed: int
    gap: int


_Match = tuple[_CompiledTemplate, list[Pair]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template], min_coverage: float = 0.8
) -> DataFrame:
    """Scan each full text and add its `matches`, their distinct `licenses`, and the `strictest` license family.

    A match must align at least `min_coverage` of a template's words, including all its keywords, ignoring case,
    punctuation and line breaks. Each match has a `license`, `family`, `coverage` and character span (`start`, `end`).

    A passage of any length is a candidate for alignment if it contains that many template words in order, with gaps of
    at most nine words or the template length, whichever is greater. For templates under five words, the gap limit is
    the template length. Words further apart are not treated as part of the same notice.

    Matches are ranked by aligned word count * coverage * aligned fraction of the span, with ties broken by template
    order. A match is dropped if a higher-ranked one has aligned any of its keywords (or any of its words, if it has no
    keywords). Two licenses named in one sentence are therefore both reported, with overlapping spans.

    Null or empty texts yield no matches and a null family. Existing output columns are overwritten, and duplicate rows
    are preserved.
    """
    patterns = [
        _compile_template(template, min_coverage)
        for template in templates
        if _tokenize(template.text)
    ]
    scanned_df = with_columns_from_text(
        docs,
        _MATCHES_SCHEMA,
        lambda texts: [
            (_find_matches(text.decode(errors="replace"), patterns),) for text in texts
        ],
    )
    families = (
        F.when(F.array_contains("matches.family", family), family)
        for family in FAMILIES_BY_STRICTNESS[::-1]
    )
    return scanned_df.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("matches.license")),
            "strictest": F.coalesce(*families),
        }
    )


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _WORD.findall(text)))


def _compile_template(template: Template, min_coverage: float) -> _CompiledTemplate:
    words, positions = _tokenize(template.text), {}
    for pos, word in enumerate(words):
        positions.setdefault(word, []).append(pos)
    min_words = max(math.ceil(round(min_coverage * len(words), 9)), 1)
    max_gap = (
        len(words) if len(words) < _NOTICE_WORDS else max(len(words), _MAX_GAP_WORDS)
    )
    return _CompiledTemplate(
        template,
        words,
        positions,
        frozenset(_tokenize(template.key_words)),
        min_words,
        max_gap,
    )


def _find_matches(text: str, patterns: Sequence[_CompiledTemplate]) -> list[tuple]:
    words = _tokenize(text)
    vocabulary = set(words)
    candidates = (
        pattern
        for pattern in patterns
        if pattern.key_words <= vocabulary
        and sum(word in vocabulary for word in pattern.words) >= pattern.needed
    )
    raw_matches = [
        (pattern, pairs)
        for pattern in candidates
        for pairs in _find_alignments(words, pattern)
    ]
    if not raw_matches:
        return []

    spans = [word.span() for word in _WORD.finditer(text)]
    matches = []
    for pattern, pairs in _deduplicate_matches(raw_matches, words):
        template = pattern.template
        coverage = len(pairs) / len(pattern.words)
        matches.append(
            (
                template.license,
                template.family,
                coverage,
                spans[pairs[0][0]][0],
                spans[pairs[-1][0]][1],
            )
        )
    return sorted(matches, key=lambda match: match[-1])


def _deduplicate_matches(
    raw_matches: list[_Match], words: list[str]
) -> Iterator[_Match]:
    """Yield one match per license mention, preferring the least overlap with other mentions, then the best rank."""

    def word_span(match: _Match) -> range:
        _, pairs = match
        return range(pairs[0][0], pairs[-1][0] + 1)

    def rank_key(match: _Match) -> float:
        # Penalize inserted words; otherwise a match spanning two notices would outrank both.
        pattern, pairs = match
        return -(len(pairs) ** 3) / (len(pattern.words) * len(word_span(match)))

    matches_by_mention = defaultdict(list)
    for pattern, pairs in sorted(raw_matches, key=rank_key):
        aligned_positions = [pos for pos, _ in pairs]
        mention = tuple(
            [pos for pos in aligned_positions if words[pos] in pattern.key_words]
            or aligned_positions
        )
        matches_by_mention[pattern.template.license, mention].append((pattern, pairs))

    accepted_mentions, used_positions = {}, set()
    for (_, mention), matches in matches_by_mention.items():
        if used_positions.isdisjoint(mention):
            _, best_pairs = matches[0]
            used_positions.update(pos for pos, _ in best_pairs)
            accepted_mentions[mention] = matches

    mention_positions = set().union(*accepted_mentions)
    for matches in accepted_mentions.values():
        yield min(
            matches,
            key=lambda match: len(mention_positions.intersection(word_span(match))),
        )


def _find_alignments(
    words: list[str], pattern: _CompiledTemplate
) -> Iterator[list[Pair]]:
    """Yield passage alignments that meet the template's coverage and keyword requirements.

    Aligning per passage lets a word be a unique anchor even if it repeats elsewhere in the text. A passage that
    overlaps an earlier one is also aligned without the overlap, since it may be a separate notice.
    """
    stops = [0]
    for stop, start in _find_candidate_passages(words, pattern).items():
        earlier_stop = stops[bisect_right(stops, stop - pattern.needed) - 1]
        stops.append(stop)
        for offset in sorted({start, max(start, earlier_stop)}):
            pairs = align(words[offset:stop], pattern.words)
            if len(pairs) >= pattern.needed and pattern.key_words <= {
                pattern.words[pos] for _, pos in pairs
            }:
                yield [
                    (offset + text_pos, template_pos)
                    for text_pos, template_pos in pairs
                ]


def _find_candidate_passages(
    words: list[str], pattern: _CompiledTemplate
) -> dict[int, int]:
    """Return {stop: start}, ordered by stop, for each chain of enough in-order template words within the gap limit.

    A chain is a (word count, start) tuple, so the maximum chain ending at a word has the most matched words, then the
    shortest span. Chains are indexed by their last template position and evicted once they exceed the gap limit.
    """
    empty_chain = (0, 0)
    max_skipped = len(pattern.words) - pattern.needed
    chains = defaultdict(dict)
    best_chains = [empty_chain] * len(pattern.words)
    window = deque()
    start_by_stop = {}
    prev_best = empty_chain
    for text_pos in [pos for pos, word in enumerate(words) if word in pattern.places]:
        while window and text_pos - window[0] - 1 > pattern.gap:
            expired_pos = window.popleft()
            for template_pos in pattern.places[words[expired_pos]]:
                if (
                    chains[template_pos].pop(expired_pos, None)
                    == best_chains[template_pos]
                ):
                    best_chains[template_pos] = max(
                        chains[template_pos].values(), default=empty_chain
                    )
        window.append(text_pos)

        prefix_max = list(accumulate(best_chains, max, initial=(0, text_pos)))
        best = empty_chain
        for template_pos in pattern.places[words[text_pos]]:
            count, start = prefix_max[template_pos]
            if template_pos - count <= max_skipped:
                chains[template_pos][text_pos] = chain = (count + 1, start)
                best_chains[template_pos], best = max(
                    best_chains[template_pos], chain
                ), max(best, chain)
        count, start = best
        if count >= pattern.needed:
            start_by_stop[text_pos + 1] = start
            if prev_best == (count - 1, start):
                # Drop the shorter passage when the very next word extends the same chain.
                start_by_stop.pop(text_pos, None)
        prev_best = best
    return start_by_stop

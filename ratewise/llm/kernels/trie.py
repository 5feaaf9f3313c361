"""A trie of URL rules, keyed by host labels from right to left, then path segments from left to right.

Edges are stored in one flat dictionary keyed by ``(node, label)``, so a trie of any depth can be broadcast as plain data.
"""

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc

ROOT = 0

# Label of the edge from a host to its paths. It cannot collide with a host label or path segment.
PATH_ROOT_LABEL = "/"

# Fields are in precedence order, so the match that compares greater takes priority.
MATCH_TYPE = pa.struct(
    [("length", pa.int32()), ("blocks", pa.bool_()), ("rule", pa.string())]
)

Match = tuple[int, bool, str]
Edges = dict[tuple[int, str], int]
TerminalRules = dict[int, dict[int, dict[str, Match]]]


def build(rules: pa.Table) -> tuple[Edges, TerminalRules, int]:
    """Build a trie from ``(host, path, blocks)`` rules and return it with the length of the longest rule path.

    A rule's path may end mid-segment, so each node stores its rules' final segments as prefixes, grouped by length.
    """
    edges: Edges = {}
    terminal_rules: TerminalRules = {}
    for host, path, blocks in zip(
        *(rules[name].to_pylist() for name in ("host", "path", "blocks"))
    ):
        *segments, last_segment = path.split("/")
        node = ROOT
        for label in [*reversed(host.split(".")), PATH_ROOT_LABEL, *segments]:
            node = edges.setdefault((node, label), len(edges) + 1)
        matches_by_prefix = terminal_rules.setdefault(node, {}).setdefault(
            len(last_segment), {}
        )
        match = (len(host + path), blocks, host + path)
        matches_by_prefix[last_segment] = max(
            match, matches_by_prefix.get(last_segment, match)
        )
    return edges, terminal_rules, max(map(len, rules["path"].to_pylist()), default=0)


def _iter_path_roots(edges: Edges, host: str) -> Iterator[int]:
    """Yield the root nodes of the path rules for a host and its parent domains."""
    node = ROOT
    for label in reversed(host.split(".")):
        if (node := edges.get((node, label))) is None:
            return
        if root := edges.get((node, PATH_ROOT_LABEL)):
            yield root


def _iter_matches(
    edges: Edges, terminal_rules: TerminalRules, node: int, path: str
) -> Iterator[Match]:
    for segment in path.split("/"):
        for length, matches_by_prefix in terminal_rules.get(node, {}).items():
            if match := matches_by_prefix.get(segment[:length]):
                yield match
        if (node := edges.get((node, segment))) is None:
            return


def matcher(
    trie: tuple[Edges, TerminalRules, int],
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Return a function that finds the longest matching rule for each host and path.

    Paths are truncated to the longest rule path, and each distinct host and URL is looked up once per batch.
    """
    edges, terminal_rules, max_path_length = trie

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        get_path_roots = cache(lambda host: list(_iter_path_roots(edges, host)))

        def find_longest_match(url: str) -> Match | None:
            host, _, path = url.partition(PATH_ROOT_LABEL)
            matches = (
                match
                for root in get_path_roots(host)
                for match in _iter_matches(edges, terminal_rules, root, path)
            )
            return max(matches, default=None)

        urls = pc.binary_join_element_wise(
            hosts, pc.utf8_slice_codeunits(paths, 0, max_path_length), PATH_ROOT_LABEL
        )
        encoded_urls = urls.dictionary_encode()
        return pa.array(
            map(find_longest_match, encoded_urls.dictionary.to_pylist()), MATCH_TYPE
        ).take(encoded_urls.indices)

    return match_batch

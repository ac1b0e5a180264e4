"""Allow and block lists for URLs, as a trie over reversed host labels and then path segments."""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.documents import sanitize_text
from tallyline.llm.indexes import build_broadcast_indexes, with_matches

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Fields are ordered by precedence, so the maximum is the best match. "block" sorts after "allow".
MATCH_TYPE = "struct<labels: int, path_length: int, verdict: string, rule: string>"
ROOT = 0


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and a ``verdict`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``, which is "allow" or "block". A rule matches
    its host and all subdomains if its path is a prefix of the URL's. The longest match wins: the
    most host labels, then the longest path, with ties going to "block". If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    Rules without a host or a verdict are ignored, a null path matches every path, and an unknown
    verdict is an error. Each row is evaluated independently, and other columns are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    normalized_rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).filter("host != '' AND verdict IS NOT NULL")
    tries = build_broadcast_indexes(
        normalized_rules, F.octet_length(F.concat("host", "path")), build_trie
    )

    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    matched, matches_col = with_matches(
        parsed, [F.col("host"), F.col("path")], tries, _match_urls, MATCH_TYPE
    )
    best_match = F.array_max(matches_col)
    verdict = F.coalesce(best_match["verdict"], F.lit(default))
    return matched.withColumns({"rule": best_match["rule"], "verdict": verdict}).drop(
        matches_col
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def build_trie(
    hosts: pa.Array, paths: pa.Array, verdicts: pa.Array
) -> tuple[dict, dict, dict]:
    """Build the trie as flat dictionaries of edges, rules and rule tail lengths.

    Edges are host labels, then full path segments with their trailing slash. A rule's tail is the
    text after its last slash, and is matched as a prefix of the URL's next segment.
    """
    edges, rules, tail_lengths = {}, {}, {}
    for host, path, verdict in zip(
        hosts.to_pylist(), paths.to_pylist(), verdicts.to_pylist()
    ):
        if verdict not in VERDICTS:
            raise ValueError(
                f"The rule {host}{path} has the unknown verdict {verdict!r}."
            )
        labels = host.split(".")
        *segments, tail = path.split("/")
        node = ROOT
        for edge_key in [*reversed(labels), *(f"{segment}/" for segment in segments)]:
            node = edges.setdefault((node, edge_key), len(edges) + 1)
        rule = (len(labels), len(path), verdict, host + path)
        rules[node, tail] = max(rule, rules.get((node, tail), rule))
        tail_lengths[node] = tuple({len(tail), *tail_lengths.get(node, ())})
    return edges, rules, tail_lengths


def _iter_matching_rules(
    trie: tuple[dict, dict, dict], host: str, path: str
) -> Iterator[tuple]:
    edges, rules, tail_lengths = trie
    segments = path.split("/")
    host_node = ROOT
    for label in reversed(host.split(".")):
        node = host_node = edges.get((host_node, label))
        if host_node is None:
            return
        for segment in segments:
            for length in tail_lengths.get(node, ()):
                if rule := rules.get((node, segment[:length])):
                    yield rule
            if (node := edges.get((node, f"{segment}/"))) is None:
                break


def _match_urls(
    trie: tuple[dict, dict, dict], hosts: pa.Array, paths: pa.Array
) -> list[list]:
    return [
        list(_iter_matching_rules(trie, *url))
        for url in zip(hosts.to_pylist(), paths.to_pylist())
    ]

"""Extract the main text of web pages by diffing each against its nearest neighbours on the host.

Pages with adjacent URL paths share a template. Their lines are aligned by longest common
subsequence (LCS), and the lines that a page shares with its neighbours are removed. Ads, comments
and rotating menus vary between pages, so diffing cannot detect them; they are removed if the
markup identifies them as boilerplate (see ``page_lines``).

Only line hashes are sorted and compared. Pages are globally ordered by host and path, then split
into equal-sized, slightly overlapping chunks so that large hosts do not cause task skew.

Duplicates carry no information about the template. Pages with identical lines are deduplicated
per host and have the same lines removed. A page surrounded by near-duplicates widens its search,
up to the entire host, and the wider search treats each run of near-duplicates as a single page.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    explode,
    floor,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.blocks import map_rows
from lapsewatch.llm.busy_keys import SkewedKeys
from lapsewatch.llm.columns import indices, text_or_empty
from lapsewatch.llm.page_lines import Zone, parse_page
from lapsewatch.llm.url_filters import extract_host, extract_path
from lapsewatch.operators.layout import spread, union_all
from lapsewatch.operators.ordered import (
    accumulate,
    with_range_blocks,
    through,
    with_rank,
)
from lapsewatch.sources.workspace import materialize_to_parquet

NEIGHBOURS = 6
PAGES_PER_CHUNK = 250

# Removing a line marked up as main content needs a unanimous vote of at least this many neighbours.
_VOTING_PAGES = 3
# Maximum number of additional runs searched on each side per pass, to bound task memory.
_RUNS_PER_BATCH = 4_096

_OUTLINES_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "url": pa.string(),
        "title": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
        "is_marked": pa.bool_(),
    }
)
# ``witnesses`` counts the non-duplicate neighbours compared so far, and ``votes`` holds a line's
# index once for each of them that shares it. ``is_open`` means the search needs more neighbours.
_SEARCH_STATE_SCHEMA = pa.schema(
    {
        "outline": pa.int64(),
        "rank": pa.int64(),
        "starts_run": pa.bool_(),
        "votes": pa.list_(pa.int32()),
        "witnesses": pa.int32(),
        "is_open": pa.bool_(),
        "shared": pa.list_(pa.int32()),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.list_(pa.string()),
    }
)


def _lcs_prefix_lengths(left: Sequence[int], right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left).intersection(right)
    if not common:
        return []
    positions = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in positions], [
        line for line in right if line in common
    ]
    if left == right or len(common) == 1:
        return positions[: len(right)]
    mid, right_array = len(left) // 2, np.array(right)
    forward = _lcs_prefix_lengths(left[:mid], right_array)
    backward = _lcs_prefix_lengths(left[mid:][::-1], right_array[::-1])
    split = int((forward + backward[::-1]).argmax())
    head = lcs_indices(left[:mid], right[:split])
    tail = lcs_indices(left[mid:], right[split:])
    return [positions[i] for i in head] + [positions[mid + i] for i in tail]


def _positional_matches(page: dict, other: dict) -> set[int]:
    """Return indices of content lines that ``other`` has at the same offset from either end."""
    left, right = (
        [i for i, size in enumerate(p["sizes"]) if size] for p in (page, other)
    )
    index_pairs = (*zip(left, right), *zip(left[::-1], right[::-1]))
    return {i for i, j in index_pairs if page["hashes"][i] == other["hashes"][j]}


def _match_template_lines(page: dict, other: dict) -> list[int] | None:
    """Return indices of template lines shared with ``other``, or None if it is a near-duplicate."""
    sizes = page["sizes"]
    matches = lcs_indices(page["hashes"], other["hashes"])
    same_title = page["title"] and page["title"] == other["title"]
    duplicate_threshold = 0.5 if same_title else 0.8 if page["is_marked"] else 1.0
    if sum(sizes[i] for i in matches) >= duplicate_threshold * sum(sizes):
        return None
    if matches and page["is_marked"]:
        return list(_positional_matches(page, other).intersection(matches))
    return matches


def _select_template_lines(page: dict, votes: Counter, n_voters: int) -> list[int]:
    """Return the lines voted to be template, as indices into the page's non-boilerplate lines."""
    min_votes = max(n_voters, _VOTING_PAGES) if page["is_marked"] else n_voters // 2 + 1
    candidates = (line_index for line_index, size in enumerate(page["sizes"]) if size)
    return [
        i for i, line_index in enumerate(candidates) if votes[line_index] >= min_votes
    ]


def _collect_neighbour_votes(
    page: dict, pages_by_distance: Iterable[dict], neighbours: int, has_more: bool
) -> dict:
    """Collect votes from up to ``neighbours`` pages, longest common directory prefix first."""
    directories = page["path"].split("/")[:-1]

    def common_prefix_length(other: dict) -> int:
        return len(commonprefix([directories, other["path"].split("/")[:-1]]))

    votes = list(page.get("votes", ()))
    n_voters = page.get("witnesses", 0)
    for other in sorted(pages_by_distance, key=common_prefix_length, reverse=True):
        if n_voters == neighbours:
            break
        if (matches := _match_template_lines(page, other)) is not None:
            votes += matches
            n_voters += 1
    is_open = n_voters < neighbours and has_more and any(page["sizes"])
    return page | {
        "votes": votes if is_open else [],
        "witnesses": n_voters,
        "is_open": is_open,
        "shared": (
            [] if is_open else _select_template_lines(page, Counter(votes), n_voters)
        ),
    }


def _pages_at_distances(
    pages: dict, host: str, origin: int, distances: Iterable[int]
) -> list[dict]:
    """Look up pages by ``(host, position)`` at the given distances on both sides of ``origin``."""
    keys = (
        (host, pos)
        for dist in distances
        for pos in sorted({origin - dist, origin + dist})
    )
    return [pages[key] for key in keys if key in pages]


def _search_nearby(chunk: pa.Table, neighbours: int, chunk_pages: int) -> pa.Table:
    pages = {(page["host"], page["rank"]): page for page in chunk.to_pylist()}
    states = []
    for (host, rank), page in pages.items():
        if rank // chunk_pages != page["chunk"]:
            continue
        prev = pages.get((host, rank - 1))
        in_run = (
            prev
            and _match_template_lines(page, prev) is None
            and _match_template_lines(prev, page) is None
        )
        candidates = _pages_at_distances(pages, host, rank, range(1, neighbours + 1))
        has_more = bool(_pages_at_distances(pages, host, rank, [neighbours + 1]))
        states.append(
            _collect_neighbour_votes(page, candidates, neighbours, has_more)
            | {"starts_run": not in_run}
        )
    return pa.Table.from_pylist(states, _SEARCH_STATE_SCHEMA)


def _search_further(
    pages: DataFrame, run_starts: DataFrame, distances: range, neighbours: int
) -> DataFrame:
    """Extend each page's search to the first page of every run at ``distances`` from its own."""

    def search_chunk(chunk: pa.Table, run_table: pa.Table) -> pa.Table:
        runs = {(page["host"], page["run"]): page for page in run_table.to_pylist()}
        states = []
        for page in chunk.to_pylist():
            candidates = _pages_at_distances(runs, page["host"], page["run"], distances)
            unvisited = [
                other
                for other in candidates
                if abs(other["rank"] - page["rank"]) > neighbours
            ]
            has_more = bool(
                _pages_at_distances(runs, page["host"], page["run"], [distances.stop])
            )
            states.append(
                _collect_neighbour_votes(page, unvisited, neighbours, has_more)
            )
        return pa.Table.from_pylist(states, _SEARCH_STATE_SCHEMA)

    bounds = pages.groupBy("chunk").agg(
        F.min("run").alias("first"), F.max("run").alias("last")
    )
    preceding = sequence(col("first") - distances.stop, col("last") - distances.start)
    following = sequence(col("first") + distances.start, col("last") + distances.stop)
    required_runs = bounds.select(
        col("chunk").alias("asker"),
        explode(array_union(preceding, following)).alias("run"),
    )
    cogrouped = pages.groupBy("chunk").cogroup(
        required_runs.join(run_starts, "run").groupBy("asker")
    )
    return materialize_to_parquet(
        cogrouped.applyInArrow(search_chunk, from_arrow_schema(_SEARCH_STATE_SCHEMA)),
        "searches",
    )


def _build_outline(page: dict) -> dict:
    """Build the hashes and sizes used for diffing. Boilerplate is aligned too, but has size 0."""
    title, lines = parse_page(page["html"])
    return {
        "title": zlib.crc32(title.encode()),
        "hashes": [zlib.crc32(f"{line.tag} {line.text}".encode()) for line in lines],
        "sizes": [
            0 if line.zone == Zone.FURNITURE else len(line.text) for line in lines
        ],
        "is_marked": any(line.zone >= Zone.MAIN for line in lines),
    }


def _extract_candidate_lines(page: dict) -> dict:
    _, lines = parse_page(page["html"])
    return {"lines": [line.text for line in lines if line.zone != Zone.FURNITURE]}


def _run_search_passes(
    ranked_pages: DataFrame, neighbours: int, chunk_pages: int
) -> DataFrame:
    """Return the search states from all passes. Only a page's final state has ``shared`` lines."""

    def chunk_id_at(offset: int) -> Column:
        return floor((col("rank") + offset) / chunk_pages)

    chunk_id = explode(
        sequence(chunk_id_at(-neighbours - 1), chunk_id_at(neighbours + 1))
    )
    chunks = ranked_pages.withColumn("chunk", chunk_id).groupBy("chunk")
    first_pass = chunks.applyInArrow(
        lambda chunk: _search_nearby(chunk, neighbours, chunk_pages),
        from_arrow_schema(_SEARCH_STATE_SCHEMA),
    )
    passes = [materialize_to_parquet(first_pass, "searches")]
    if passes[0].where("is_open").isEmpty():
        return passes[0]

    required_pages = (
        passes[0].where("starts_run OR is_open").select("rank", "starts_run")
    )
    run_id = through(col("starts_run").cast("long"))
    runs = accumulate(
        with_range_blocks(required_pages, "rank"), [], ["rank"], run=run_id
    )
    page_runs = materialize_to_parquet(ranked_pages.join(runs, "rank"), "page-runs")
    # Re-alias the columns: the two sides of a cogroup must not share column references.
    run_starts = page_runs.where("starts_run").toDF(*page_runs.columns)
    distances = range(4 * neighbours)
    while not (pending := passes[-1].where("is_open")).isEmpty():
        pages = page_runs.join(pending.select("rank", "votes", "witnesses"), "rank")
        pages = pages.withColumn("chunk", chunk_id_at(0))
        passes.append(_search_further(pages, run_starts, distances, neighbours))
        distances = range(
            distances.stop, distances.stop + min(7 * distances.stop, _RUNS_PER_BATCH)
        )
    return union_all(passes)


def _find_lines_to_remove(
    pages: DataFrame, neighbours: int, chunk_pages: int
) -> DataFrame:
    url = col("url")
    dedup_cols = ("host", "title", "hashes", "sizes", "is_marked")
    outlines = map_rows(
        pages.where(extract_host(url) != ""), _build_outline, _OUTLINES_SCHEMA
    )
    with_paths = outlines.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).drop("url")
    hashed = materialize_to_parquet(
        with_paths.withColumn("outline", xxhash64(*dedup_cols)), "page-outlines"
    )
    first_pages = hashed.groupBy("outline").agg(
        F.min(struct("path", "key", *dedup_cols)).alias("page")
    )
    deduplicated = materialize_to_parquet(
        first_pages.select("outline", "page.*"), "distinct-outlines"
    )
    states = _run_search_passes(
        with_rank(deduplicated, "host", "path", "key"), neighbours, chunk_pages
    )

    shared_lines = states.where(F.size("shared") > 0).select("outline", "shared")
    keys = hashed.select("key", "outline")
    shared_by_key = SkewedKeys.of(keys, "outline").join(
        keys.distinct(), shared_lines, spread_by="key"
    )
    return materialize_to_parquet(shared_by_key.select("key", "shared"), "shared-lines")


def extract_main_text(
    pages: DataFrame, neighbours: int = NEIGHBOURS, chunk_pages: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_shared`` (template lines removed) per row.

    ``text`` has one line per block, in page order, and is empty for a null or empty ``html``. A
    line is removed if a majority of the page's ``neighbours`` share it; inside marked-up main
    content, all of them must have it at the same position. Near-duplicates of the page are skipped
    in favour of the next nearest pages. Ties on URL are broken by a hash of the row. A page with no
    host, or with only near-duplicates on its host, is cleaned using its markup alone.

    Pages are parsed twice, which is cheaper than storing and sorting their text.
    """
    keyed_pages = pages.select(
        xxhash64("page_id", text_or_empty("url"), text_or_empty("html")).alias("key"),
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        make_valid_utf8(text_or_empty("html")).alias("html"),
    )
    keyed_pages = spread(keyed_pages, ["key"])
    lines_to_remove = _find_lines_to_remove(keyed_pages, neighbours, chunk_pages)
    with_lines = map_rows(
        keyed_pages, _extract_candidate_lines, _CANDIDATES_SCHEMA
    ).join(lines_to_remove, "key", "left")
    shared = coalesce("shared", array())
    main_indices = array_except(indices(0, F.size("lines")), shared)
    main_lines = transform(main_indices, lambda i: col("lines")[i])
    return with_lines.select(
        "page_id",
        "url",
        array_join(main_lines, "\n").alias("text"),
        F.size(shared).alias("n_shared"),
    )

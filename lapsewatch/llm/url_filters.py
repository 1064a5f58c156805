"""Allowing and blocking URLs by explicit rules and by a learned tree of path templates.

Everything here is built-in functions. The tree has one root per host and one level per path
segment. Numbers and ids in a segment become ``{n}`` and ``{id}``; segments too rare to be part of a
site's layout become ``*``, unless their labels set them apart; and sibling branches whose labels
are statistically alike are merged, with everything below them. A template is rejected if its
smoothed share of bad labels is high.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    substr,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from lapsewatch.llm.columns import ascii_lower, indices, let
from lapsewatch.operators.layout import get_shuffle_partitions, with_group_aggregates
from lapsewatch.sources.workspace import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
# Words that mark gambling, drug, adult and spam pages.
UNWANTED_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ID_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[a-f-]{0,35}\d)[0-9a-f][0-9a-f-]{15,127}+(?![0-9a-z])"
)
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|[^<>]*>)"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Branches that stand out from their siblings are alike if their rates round to the same fifth.
_BANDS = 5


def extract_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def longest_matching_rule(
    host: Column, path: Column, rules: Iterable[UrlRule]
) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, or null. On a tie, a block wins."""

    def stated(name: str, verdict: str) -> Column:
        return struct(lit(name).alias("name"), lit(verdict).alias("verdict"))

    cases = when(lit(False), stated("", ""))
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)):
        on_host = (host == rule.host) | host.endswith(f".{rule.host}")
        cases = cases.when(
            on_host & path.startswith(rule.path), stated(rule.name, rule.verdict)
        )
    return cases


def looks_unwanted(
    html: Column, terms: Sequence[str] = UNWANTED_TERMS, min_words: int = 30
) -> Column:
    """A weak label: the page has hardly any text, or one of ``terms`` in it. Null without a page.

    It is too noisy to judge one page by, but telling when nearly all of a template's pages have it.
    """
    visible = lower(regexp_replace(html, _MARKUP, " "))
    words = regexp_extract_all(visible, lit(r"\p{L}+"), 0)
    unwanted = lit(list(terms)).cast("array<string>")
    label = let(
        words, lambda seen: (size(seen) < min_words) | arrays_overlap(seen, unwanted)
    )
    return when(html.isNotNull(), label)


@dataclass(frozen=True)
class TreeSettings:
    """How a tree generalises and when it rejects.

    ``max_depth``: levels of the tree; the last one takes all remaining segments as one.
    ``min_urls``, ``min_share``: what a segment needs among its siblings to keep its name. One
    with ``min_urls`` labels that are unlike its siblings' keeps it at any share.
    ``max_z``: standard errors within which a branch's rate of bad labels is like its siblings'.
    ``prior_weight``: labels at the corpus-wide rate that are added to every template.
    ``min_purity``: the smoothed rate from which a template is rejected.
    """

    max_depth: int = 6
    min_urls: int = 5
    min_share: float = 0.001
    max_z: float = 2.0
    prior_weight: float = 2.0
    min_purity: float = 0.75


def _root_columns(url: Column, settings: TreeSettings) -> dict[str, Column]:
    shaped = regexp_replace(
        regexp_replace(extract_path(url), _ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    steps = split(substr(shaped, lit(2)), "/", settings.max_depth)
    return {"template": extract_host(url), "steps": steps}


@dataclass(frozen=True)
class _Salting:
    """Deals the rows of a busy node over tasks by ``draw``, about ``task_urls`` to each."""

    task_urls: int
    draw: Column

    def join(
        self, rows: DataFrame, nodes: DataFrame, key: str, may_match: Column
    ) -> DataFrame:
        """Left-join ``nodes`` that count their ``urls``. Rows that cannot match are scattered."""
        counted = nodes.withColumn(
            "salts", ceil(col("urls") / self.task_urls).cast("int")
        )
        # No URL counts for two of the nodes, so fewer of them are busy than there are tasks.
        busy = counted.filter("salts > 1").select(xxhash64(key).alias("node"), "salts")
        marked = rows.withColumn("node", xxhash64(key)).join(
            broadcast(busy), "node", "left"
        )
        salt = when(may_match, pmod(self.draw, coalesce("salts", lit(1))))
        salted = marked.withColumn("salt", salt.otherwise(self.draw)).drop(
            "node", "salts"
        )
        per_salt = counted.withColumn("salt", explode(indices(0, col("salts"))))
        return salted.join(
            per_salt.drop("salts", *_COUNT_COLUMNS), [key, "salt"], "left"
        ).drop("salt")


def _has_host() -> Column:
    return substring_index("template", "/", 1) != ""


def _descend(
    rows: DataFrame, depth: int, branches: DataFrame, salting: _Salting
) -> DataFrame:
    """Extend each row's ``template`` by the branch that its segment at ``depth`` belongs to."""
    step = get("steps", depth)
    at_edges = rows.withColumn("edge", xxhash64("template", step))
    found = salting.join(at_edges, branches, "edge", _has_host() & step.isNotNull())
    branch = when(step.isNotNull(), coalesce("branch", lit("*")))
    return found.withColumn("template", concat_ws("/", "template", branch)).select(
        *rows.columns
    )


def _sum_counts(rows: DataFrame, *key: Column | str) -> DataFrame:
    return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _find_named_branches(
    paths: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """The ``branch`` of every ``edge`` (a hash of template and segment) that is not a wildcard."""
    deep_enough = paths.filter(size("steps") > depth)
    children = _sum_counts(deep_enough, "template", get("steps", depth).alias("step"))
    totals = {f"all_{name}": F.sum(name) for name in _COUNT_COLUMNS}
    siblings = with_group_aggregates(children, ["template"], ["step"], **totals)
    needed = greatest(col("all_urls") * settings.min_share, lit(settings.min_urls))
    rate = try_divide("bad", "labelled")
    usual = try_divide("all_bad", "all_labelled")
    is_usual = (rate - usual) ** 2 * col("labelled") <= settings.max_z**2 * usual * (
        1 - usual
    )
    is_comparable = col("labelled") >= settings.min_urls
    named = siblings.filter((col("urls") >= needed) | (is_comparable & ~is_usual))

    band = when(is_usual, -1).otherwise(F.round(rate * _BANDS))
    # With too few labels to compare, a branch stays apart rather than share its siblings' fate.
    kind = when(is_comparable, band.cast("string")).otherwise(concat(lit("/"), "step"))
    kinds = materialize_to_parquet(
        named.select("template", "step", "urls", kind.alias("kind")), "url-kinds"
    )
    ends = {"first": F.min("step"), "last": F.max("step")}
    alike = with_group_aggregates(kinds, ["template", "kind"], ["step"], **ends)
    first, last = col("first"), col("last")
    branch = when(first == last, first).otherwise(
        format_string("{%s..%s}", first, last)
    )
    edge = xxhash64("template", "step").alias("edge")
    return alike.select(edge, branch.alias("branch"), "urls")


@dataclass(frozen=True)
class TemplateTree:
    """The named branches of each level, and per ``template`` its counts, purity and verdict.

    ``task_urls`` is one task's share of the URLs. A node with more is joined in several tasks.
    """

    levels: tuple[DataFrame, ...]
    templates: DataFrame
    settings: TreeSettings
    task_urls: int

    @classmethod
    def fit(
        cls, labelled: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> TemplateTree:
        """Learn from all rows of ``url`` and ``is_bad``. A null label only shapes the tree.

        URLs without a host are left out. Only counts per shaped path are shuffled.
        """
        rows = labelled.select("url", "is_bad").withColumns(
            _root_columns(col("url"), settings)
        )
        counted = rows.groupBy("template", "steps").agg(
            count("*").alias("urls"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        paths = materialize_to_parquet(counted, "url-paths").filter(
            col("template") != ""
        )
        bad_rate = try_divide(F.sum("bad"), F.sum("labelled"))
        overall = paths.agg(F.max(size("steps")), bad_rate, F.sum("urls"))
        depth, prior, urls = (figure or 0 for figure in overall.first())
        task_urls = max(1, math.ceil(urls / get_shuffle_partitions(paths)))

        levels = []
        for level in range(depth):
            levels.append(
                materialize_to_parquet(
                    _find_named_branches(paths, level, settings), "url-branches"
                )
            )
            paths = _descend(
                paths, level, levels[-1], _Salting(task_urls, F.hash("steps"))
            )

        weight = settings.prior_weight
        purity = (col("bad") + weight * prior) / (col("labelled") + weight)
        rejected = (col("bad") > 0) & (purity >= settings.min_purity)
        judged = _sum_counts(paths, "template").withColumns(
            {"purity": purity, "rejected": rejected}
        )
        return cls(
            tuple(levels),
            materialize_to_parquet(judged, "url-templates"),
            settings,
            task_urls,
        )

    def locate(self, rows: DataFrame, spread_by: Sequence[str] = ("url",)) -> DataFrame:
        """Add each ``url``'s ``template``, with ``purity`` and ``rejected`` if the tree has it.

        The rows of a busy host or template are dealt over tasks by the columns ``spread_by``.
        """
        salting = _Salting(self.task_urls, F.hash(*spread_by))
        rows = rows.withColumns(_root_columns(col("url"), self.settings))
        for depth, branches in enumerate(self.levels):
            rows = _descend(rows, depth, branches, salting)
        deeper = repeat(lit("/*"), size("steps") - len(self.levels))
        rows = rows.withColumn("template", concat("template", deeper)).drop("steps")
        return salting.join(rows, self.templates, "template", _has_host())


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], tree: TemplateTree
) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    The longest fitting rule decides. Without one, a URL is blocked if its template is rejected. A
    URL whose template the tree has not seen is allowed, and so is a null or malformed one.
    """
    url = col("url")
    located = tree.locate(pages.select("page_id", "url"), spread_by=("page_id", "url"))
    parted = located.withColumns({"host": extract_host(url), "path": extract_path(url)})
    rule = longest_matching_rule(col("host"), col("path"), rules)
    verdict = coalesce(rule["verdict"], when(col("rejected"), BLOCK).otherwise(ALLOW))
    return parted.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )

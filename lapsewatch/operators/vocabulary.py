"""The model's feature columns, which depend on the categories, regions and channels in the data."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, get, lit, max_by, struct

from lapsewatch.functions.levels import normalize_level
from lapsewatch.operators.ordered import accumulate, with_range_blocks, through
from lapsewatch.operators.snapshot import Snapshot, filter_history_orders
from lapsewatch.sources.workspace import materialize

# The features that every model starts with, in model order.
BASE_FEATURES = (
    "freq_180",
    "spend_total",
    "spend_avg",
    "coupon_rate",
    "recency_days",
    "tenure_days",
    "arpu",
)

# Known categorical levels. The first region and channel are reference levels with no one-hot column.
CATEGORIES = ("Accesorio", "Cerveza", "Destilado", "Vino")
REGIONS = ("Centro", "Norte", "Sur")
CHANNELS = ("Tienda", "Web", "WhatsApp")

_PREFIXES = ("share_", "region_", "canal_")


@dataclass(frozen=True)
class Vocabulary:
    """The categorical levels that are encoded as share or one-hot features.

    Levels are not normalized, so ``App`` and ``app`` each get a one-hot column. ``usual_flags``
    lists the feature for the most frequent spelling among each set of such variants.
    """

    categories: tuple[str, ...] = ()
    regions: tuple[str, ...] = ()
    canals: tuple[str, ...] = ()
    usual_flags: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in model order."""
        groups = zip(_PREFIXES, (self.categories, self.regions, self.canals))
        level_features = [
            prefix + level for prefix, levels in groups for level in levels
        ]
        return (*BASE_FEATURES, *level_features)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from each feature name to its column name in a feature table.

        Plain ASCII names are used as is. Spark cannot distinguish ``share_Vino`` from ``share_vino``,
        so names that differ only by case, and those with dots or spaces, get a positional name.
        """
        name_counts = Counter(name.lower() for name in self.names)

        def is_safe_column_name(name: str) -> bool:
            return name_counts[name.lower()] == 1 and bool(
                re.fullmatch(r"\w+", name, re.ASCII)
            )

        return {
            name: name if is_safe_column_name(name) else f"feature_{position}"
            for position, name in enumerate(self.names)
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return this vocabulary as a DataFrame in the output format of ``learn_vocabulary``."""
        levels = [
            *[None] * len(BASE_FEATURES),
            *self.categories,
            *self.regions,
            *self.canals,
        ]
        columns = {
            "position": pa.array(range(len(levels)), pa.int32()),
            "feature": pa.array(self.names),
            "level": pa.array(levels, pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Load the result of ``learn_vocabulary``, which becomes part of a model."""
        rows = sorted(table.select("position", "feature", "level").collect())
        return cls(
            *(
                tuple(row.level for row in rows if row.feature.startswith(prefix))
                for prefix in _PREFIXES
            )
        )


DEFAULT_VOCABULARY = Vocabulary(CATEGORIES, REGIONS[1:], CHANNELS[1:])


def _level_occurrences(
    users: DataFrame, orders: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return each ``level`` occurrence in historical orders and buyers; ``kind`` indexes ``_PREFIXES``."""
    history = filter_history_orders(orders, snapshot)
    buyers = users.join(history.select("user_id").distinct(), "user_id", "left_semi")
    categories = history.selectExpr("0 AS kind", "category AS level")
    return categories.union(buyers.selectExpr("stack(2, 1, region, 2, canal)")).dropna()


def learn_vocabulary(
    users: DataFrame, orders: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return one row per feature, with its ``position`` and ``level``.

    Levels are not normalized and are sorted by code point. The first region and the first channel
    are the reference levels and get no one-hot column.
    """
    return _levels_to_features(_level_occurrences(users, orders, snapshot).distinct())


def _levels_to_features(levels: DataFrame) -> DataFrame:
    kind = col("kind")
    running_counts = accumulate(
        with_range_blocks(levels, "kind", "level"),
        by=[],
        order=["kind", "level"],
        shares=through((kind == 0).cast("int")),
        regions=through((kind == 1).cast("int")),
        canals=through((kind == 2).cast("int")),
    )
    offset = expr("shares + greatest(regions - 1, 0) + greatest(canals - 1, 0) - 1")
    level_features = running_counts.filter(
        "NOT (kind = 1 AND regions = 1 OR kind = 2 AND canals = 1)"
    ).select(
        (offset + len(BASE_FEATURES)).cast("int").alias("position"),
        concat(get(lit(list(_PREFIXES)), kind), "level").alias("feature"),
        "level",
    )
    base_features = levels.sparkSession.tvf.posexplode(lit(list(BASE_FEATURES)))
    return base_features.toDF("position", "feature").unionByName(
        level_features, allowMissingColumns=True
    )


def fit_vocabulary(
    users: DataFrame, orders: DataFrame, snapshot: Snapshot
) -> Vocabulary:
    """Fit on all levels, however rare, and record each region's and channel's most frequent spelling."""
    occurrences = _level_occurrences(users, orders, snapshot)
    level_counts = materialize(occurrences.groupBy("kind", "level").count())
    variant_groups = level_counts.filter("kind > 0").groupBy(
        "kind", normalize_level("level")
    )
    most_frequent = variant_groups.agg(
        max_by("level", struct("count", "level"))
    ).collect()
    return replace(
        Vocabulary.from_table(_levels_to_features(level_counts.drop("count"))),
        usual_flags=tuple(
            sorted(_PREFIXES[kind] + level for kind, _, level in most_frequent)
        ),
    )

"""Finding and redacting credentials, with built-in functions only.

Patterns find the secrets that have a known shape. For the rest, two character Markov models are
trained from labelled samples, one of random strings and one of ordinary words and identifiers. A
long token is a secret of kind ``random`` if the first explains it far better than the second.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    col,
    concat,
    create_map,
    exists,
    explode,
    from_json,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lapsewatch.llm.columns import (
    indices,
    let,
    merge_spans,
    replace_spans,
    prefix_scan,
    pushdown_barrier,
    text_or_empty,
)

ALPHABET = ascii_letters + digits + "_+/-"
# The models learn ordinary tokens from this length on, and judge all such tokens.
MIN_SAMPLE_CHARS = 10
MIN_LOG_RATIO = math.log(10_000)
PLACEHOLDER = "[REDACTED]"

# Listed one by one, the characters make a bit set, which is matched faster than ranges are.
_TOKEN_CHAR = f"[{ALPHABET}]"


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose ``group`` is the secret and ends the match. Matches hold one of ``hints``."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    hints: tuple[str, ...] = ("",)

    def matches(self, text: Column) -> Column:
        possible = exists(lit(list(self.hints)), lambda hint: text.contains(hint))
        found = regexp_extract_all(text, lit(self.pattern), 0)
        return when(possible, found).otherwise(array())

    def secret(self, match: Column) -> Column:
        """The secret in a match, or null if it is too short."""
        value = regexp_extract(match, self.pattern, self.group)
        return when(length(value) >= self.min_chars, value)

    def whole(self, match: Column) -> Column:
        """The match itself, or null if its secret is too short."""
        return when(self.secret(match).isNotNull(), match)


# A value assigned to a telling name, an access key id, and a long hexadecimal string.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
        hints=("=", ":"),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_chars=20),
    SecretPattern("hex", "[0123456789abcdef]{24,}", min_chars=24),
)
SECRET_KINDS = (*(shape.kind for shape in SECRET_PATTERNS), "random")


def _transition_index(token: Column, place: Column) -> Column:
    """The number of the step from the character at ``place``, counted from 1, to the next.

    ``token`` is binary, in which a place is found without walking there.
    """

    def state(at: Column) -> Column:
        return position(token.substr(at, lit(1)).cast("string"), lit(ALPHABET)) - 1

    return state(place) * len(ALPHABET) + state(place + 1)


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of characters, log P(second | first) in secrets minus that in other tokens."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
        """Count the transitions in all ``samples`` (``sample`` string, ``is_secret`` boolean).

        Rows with a null are ignored, and so are characters outside the alphabet. The model of
        secrets is mixed half and half with uniform noise, so that keys in an alphabet that the
        samples lack are still caught. Without ordinary samples, nothing counts as random.
        """
        tokens = samples.filter(col("is_secret").isNotNull()).select(
            "is_secret",
            explode(regexp_extract_all("sample", lit(f"{_TOKEN_CHAR}+"), 0)).alias(
                "token"
            ),
        )
        tokens = tokens.withColumn("token", col("token").cast("binary"))
        places = tokens.withColumn("place", explode(indices(1, length("token"))))
        step = _transition_index(col("token"), col("place"))
        size = len(ALPHABET)
        counts = np.zeros((2, size, size))
        for is_secret, number, count in (
            places.groupBy("is_secret", step).count().collect()
        ):
            counts[int(is_secret), number // size, number % size] = count
        if not counts[0].any():
            return cls((0.0,) * size**2)

        smoothed = counts + smoothing
        ordinary, secret = smoothed / smoothed.sum(axis=2, keepdims=True)
        return cls(
            tuple(np.log((secret + 1 / size) / 2 / ordinary).round(3).ravel().tolist())
        )

    def log_ratio(self, token: Column) -> Column:
        """How much likelier a token over the alphabet is as a secret, as a natural logarithm."""
        table = from_json(lit(json.dumps(self.log_ratios)), "ARRAY<DOUBLE>")
        return let(
            token.cast("binary"),
            lambda raw: aggregate(
                indices(1, length(raw)),
                lit(0.0),
                lambda total, place: total + table[_transition_index(raw, place)],
            ),
        )


def pattern_labelled_samples(docs: DataFrame) -> DataFrame:
    """Samples from a corpus itself: what the patterns find is secret, other long tokens are not."""
    text = text_or_empty()
    secrets = array_compact(
        concat(*(transform(s.matches(text), s.secret) for s in SECRET_PATTERNS))
    )
    tokens = regexp_extract_all(text, lit(f"{_TOKEN_CHAR}{{{MIN_SAMPLE_CHARS},}}"), 0)
    found = docs.select(
        pushdown_barrier(secrets.alias("secrets"), tokens.alias("tokens"))
    )
    by_label = create_map(
        lit(True),
        array_distinct("secrets"),
        lit(False),
        array_except("tokens", "secrets"),
    )
    groups = found.select(explode(by_label).alias("is_secret", "samples"))
    return groups.select(explode("samples").alias("sample"), "is_secret")


def _pattern_spans(
    text: Column, shape: SecretPattern, secret: Callable[[Column], Column]
) -> Column:
    """The spans of the secrets in a shape's leftmost, non-overlapping matches."""
    order = lit(SECRET_KINDS.index(shape.kind)).alias("order")

    def located(matches: Column, sizes: Column) -> Column:
        # A match ends where the matches and gaps so far add up to.
        gaps = F.slice(split(text, shape.pattern), 1, F.size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(prefix_scan(strides, operator.add), 2, F.size(matches))
        spans = zip_with(
            sizes,
            ends,
            lambda n, end: struct((end - n).alias("start"), order, end.alias("end")),
        )
        real = F.filter(spans, lambda found: found["start"].isNotNull())
        return when(array_max(sizes) > 0, real).otherwise(array())

    def measured(matches: Column) -> Column:
        sizes = transform(matches, lambda match: length(secret(match)))
        return let(sizes, lambda known: located(matches, known))

    return let(shape.matches(text), measured)


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """All findings (``kind``, ``start``, ``end``), by start and then in the order of ``KINDS``.

    Places are code points from 0, without the end. Each kind is found on its own, so spans of
    different kinds may overlap. The span of an assignment is its value; with ``whole_matches``
    it starts at the name.
    """
    tokens = SecretPattern(
        "random", f"{_TOKEN_CHAR}{{{MIN_SAMPLE_CHARS},}}", MIN_SAMPLE_CHARS
    )
    spans = concat(
        *(
            _pattern_spans(text, shape, shape.whole if whole_matches else shape.secret)
            for shape in SECRET_PATTERNS
        ),
        _pattern_spans(
            text,
            tokens,
            lambda token: when(model.log_ratio(token) > min_log_ratio, token),
        ),
    )
    return transform(
        sort_array(spans),
        lambda found: struct(
            lit(list(SECRET_KINDS))[found["order"]].alias("kind"),
            found["start"].alias("start"),
            found["end"].alias("end"),
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Per input row: ``doc_id`` and its ``spans``, which are none for a null or empty text."""
    spans = secret_spans(text_or_empty(), model, min_log_ratio, whole_matches)
    return docs.select("doc_id", pushdown_barrier(spans.alias("spans")))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """All rows and columns, with one placeholder in ``text`` for each run of overlapping spans.

    A text without secrets, a null one included, stays as it is.
    """
    found = secret_spans(text_or_empty(), model, min_log_ratio)
    text, spans = col("row.text"), col("spans")
    rows = docs.select(struct("*").alias("row"), pushdown_barrier(found.alias("spans")))
    rows = rows.select("row", pushdown_barrier(merge_spans(spans).alias("spans")))
    redacted = when(
        F.size(spans) > 0, replace_spans(text, spans, placeholder)
    ).otherwise(text)
    return rows.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )

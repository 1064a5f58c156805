"""Batch-encode texts to token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import TokenizedTexts, sizes_to_offsets, concat_ranges

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 900_000
_WORDS_PER_CALL = 2_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the tokenizer's exact IDs, without special tokens, appending ``end_id`` per text.

    Tokenizers that use an end-of-word suffix and drop whitespace encode each word independently.
    For these, each word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._known = {b"": self._end}
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._word_by_word = has_word_suffix and not self._ids_of([b" \t\n\v\f\r"])[0]

    def _ids_of(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, word_tokens in enumerate(ids) if word_tokens is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_idx = cache_misses[start : start + _WORDS_PER_CALL]
            for i, word_tokens in zip(
                batch_idx, self._ids_of([words[i] for i in batch_idx])
            ):
                ids[i] = self._known[words[i]] = word_tokens
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        if not self._word_by_word:
            raw_texts = texts.cast(pa.binary()).to_pylist()
            return _concat_token_ids(
                [self._ids_of([text])[0] + self._end for text in raw_texts]
            )
        words = TokenizedTexts.of(texts).with_ends()
        ids, sizes = _concat_token_ids(self._recall(words.distinct))
        tokens_per_word = sizes[words.codes]
        tokens_per_text = np.diff(
            sizes_to_offsets(tokens_per_word)[sizes_to_offsets(words.counts)]
        )
        return (
            ids[concat_ranges(sizes_to_offsets(sizes)[words.codes], tokens_per_word)],
            tokens_per_text,
        )


def _concat_token_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(packed), ID_TYPE), sizes


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json, end_id)

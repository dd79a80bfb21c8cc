"""Words of a batch of texts as integer codes, split and coded by Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each run, and the end of the last, for runs of these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_words(texts: pa.Array) -> Words:
    """Split on runs of the six ASCII white-space characters; null has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words = lists.flatten()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    there = pc.not_equal(words, "")
    if not pc.all(there, min_count=0).as_py():  # a text without any word gives one empty string
        first = starts_of(lengths)[:-1]
        lengths = np.where((lengths == 1) & ~there.to_numpy(zero_copy_only=False)[first], 0, lengths)
        words = words.filter(there)
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, starts_of(lengths))


def gather_runs(values: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[i]:starts[i + 1]]`` for each ``i`` in ``wanted``."""
    begin = starts[wanted]
    lengths = starts[wanted + 1] - begin
    shift = begin - starts_of(lengths)[:-1]
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]

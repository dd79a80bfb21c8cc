"""Token ids of whole texts with the ``tokenizers`` library, each distinct piece encoded once.

A tokenizer never joins characters across certain boundaries, so a text's ids
are those of its pieces in turn.  Pieces repeat far more often than texts do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.words import Words, gather_runs, split_words, starts_of

#: Unicode white space, and characters that only some engines count as such.
SPACE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x00"
SPACE_BESIDE_SPACE = f"[{SPACE}] | [{SPACE}]|^ | $"
SINGLE_SPACE = re.compile(r"(?<=[^\s᠎\x00]) (?=[^\s᠎\x00])")
#: Pieces kept between batches of one worker, those seen last.
REMEMBERED = 1_000_000
#: Words whose ids are put together at a time.
WORDS_AT_ONCE = 1_000_000


class Encoded(NamedTuple):
    """Ids of the consecutive texts ``first`` to ``last``: text ``first + i`` has ``ids[starts[i]:starts[i + 1]]``."""

    first: int
    last: int
    ids: np.ndarray
    starts: np.ndarray

    def as_binary(self, dtype: str) -> pa.BinaryArray:
        """The ids of each text as one value of bytes."""
        return binary_runs(self.ids.astype(dtype), self.starts)


def binary_runs(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """The bytes of each run ``values[starts[i]:starts[i + 1]]``; the runs cover all values."""
    ends = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [None, ends, pa.py_buffer(values)])


def split_before_spaces(texts: pa.Array) -> Words:
    """Pieces for byte-level tokenizers: cut before each space between two visible characters.

    Such a space always belongs to the token after it.  Texts with other
    spaces are cut one by one; a text that holds the NUL used as the mark stays whole.
    """
    texts = pc.fill_null(texts, "")
    marked = pc.replace_substring(texts, " ", "\0 ")
    odd = pc.match_substring_regex(texts, SPACE_BESIDE_SPACE)
    if pc.any(odd, min_count=0).as_py():
        own = [SINGLE_SPACE.sub("\0 ", t) for t in texts.filter(odd).to_pylist()]
        marked = pc.replace_with_mask(marked, odd, pa.array(own, marked.type))
    nul = pc.match_substring(texts, "\0")
    lists = pc.split_pattern(marked, "\0")
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if pc.any(nul, min_count=0).as_py():
        whole = zip(lists.to_pylist(), texts.to_pylist(), nul.to_pylist(), strict=True)
        lists = pa.array([[t] if n else p for p, t, n in whole], lists.type)
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, starts_of(lengths))


class PieceEncoder:
    """Encodes batches of texts.

    ``split`` gives the pieces: ``split_words`` for tokenizers that drop white
    space, ``split_before_spaces`` for byte-level ones.
    """

    def __init__(self, tokenizer_file: str, split: Callable[[pa.Array], Words]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.split = split
        self.pieces = pa.array([], pa.string())
        self.ids, self.starts = np.array([], np.uint32), np.zeros(1, np.int64)

    def _encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for at in range(0, len(pieces), 20_000):
            encoded = self.tokenizer.encode_batch_fast(pieces.slice(at, 20_000).to_pylist(), add_special_tokens=False)
            own = [e.ids for e in encoded]
            lengths += map(len, own)
            ids.append(np.fromiter(chain.from_iterable(own), np.uint32, sum(lengths[at:])))
        return np.concatenate([*ids, np.array([], np.uint32)]), np.array(lengths, np.int64)

    def _ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces, and where those of each piece start."""
        known = pc.index_in(pieces, self.pieces)
        new = known.is_null().to_numpy(zero_copy_only=False)
        ids, lengths = self._encode_new(pieces.filter(known.is_null()))
        place = pc.fill_null(known, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[new] = len(self.pieces) + np.arange(len(lengths))
        all_ids = np.concatenate((self.ids, ids))
        all_starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        found = gather_runs(all_ids, all_starts, place), starts_of(np.diff(all_starts)[place])
        unseen = np.ones(len(self.pieces), bool)
        unseen[place[~new]] = False
        rest = np.flatnonzero(unseen)[:max(0, REMEMBERED - len(pieces))]
        self.pieces = pa.concat_arrays([pieces, self.pieces.take(pa.array(rest))]).slice(0, REMEMBERED)
        self.starts = starts_of(np.concatenate((np.diff(found[1]), np.diff(all_starts)[rest])))[:len(self.pieces) + 1]
        self.ids = np.concatenate((found[0], gather_runs(all_ids, all_starts, rest)))[:self.starts[-1]]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[Encoded]:
        """The ids of all texts in turn, some texts at a time, with ``end_id`` after each; null counts as empty."""
        words = self.split(texts)
        ids, id_starts = self._ids_of(words.vocabulary)
        ids, id_starts = np.append(ids, np.uint32(end_id)), np.append(id_starts, len(ids) + 1)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(words.starts, words.starts[first] + WORDS_AT_ONCE, "right")) - 1)
            ends = words.starts[first:last + 1] - words.starts[first]
            codes = np.insert(words.codes[words.starts[first]:words.starts[last]], ends[1:], len(words.vocabulary))
            starts = starts_of(np.diff(id_starts)[codes])[ends + np.arange(len(ends))]
            yield Encoded(first, last, gather_runs(ids, id_starts, codes), starts)
            first = last


_encoders: dict[tuple, PieceEncoder] = {}


def piece_encoder(tokenizer_file: str, split: Callable[[pa.Array], Words]) -> PieceEncoder:
    """The encoder of this worker process, loaded once."""
    key = (tokenizer_file, split.__name__)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_file, split)
    return _encoders[key]

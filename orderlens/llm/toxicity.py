"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick in folded text.

Folding undoes common disguises: look-alike letters of other scripts and digits
or signs in place of letters.  Lexicon entries are word beginnings, so inflected
forms match too.  Exception phrases cancel the entries that they contain.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

#: Digits and signs used in place of letters; i, l and 1 can't be told apart and become one letter.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "!": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
              "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ι": "i",
              "κ": "k", "ν": "v", "χ": "x"}
FOLDS = str.maketrans({c: " " for c in string.punctuation + string.whitespace} | SUBSTITUTES | HOMOGLYPHS)
#: Signs at the end of a word are punctuation, not letters in disguise.
FINAL_SIGNS = re.compile(r"[!|$@]+(?!\w)")
#: Lengths of the word beginnings that can enter the lexicon; shorter words enter whole.
PREFIX = range(4, 9)


class Lexicon(NamedTuple):
    """Weights of word beginnings and phrases, and the weighted density at which a text is as likely toxic as not."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    even: float


def fold(text: str) -> str:
    """Lower-case, undo disguises, and turn punctuation into spaces; single spaces lead, part and end the words."""
    return f" {' '.join(FINAL_SIGNS.sub(' ', text).lower().translate(FOLDS).split())} "


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    weights = Counter({f" {term}": weight for term, weight in lexicon.terms.items()})
    for phrase in lexicon.exceptions:
        folded = fold(phrase)
        weights[folded] -= sum(w for term, w in lexicon.terms.items() for _ in range(folded.count(f" {term}")))
    automaton = ahocorasick.Automaton()
    for pattern, weight in weights.items():
        automaton.add_word(pattern, weight)
    automaton.make_automaton()
    return automaton


def _density(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weight of all matches by the logarithm of the number of words, so that long texts need more of them."""
    folded = fold(text or "")
    weight = sum(w for _, w in automaton.iter(folded)) if len(automaton) else 0.0
    return max(0.0, weight) / math.log2(8 + folded.count(" "))


def fit_lexicon(labelled: DataFrame, sample_texts: int = 10_000, min_texts: int = 5, min_rate: float = 0.8,
                exceptions: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic") -> Lexicon:
    """Learn the lexicon from labelled texts (label 1 is toxic).

    About ``sample_texts`` rows are used, taken by the hash of their id.  A word
    beginning, or a whole word of up to three letters, enters if at least ``min_texts`` of them have it and a share of
    ``min_rate`` of those are toxic, unless a shorter entry covers it.  Whole words
    that an entry covers but that stand in clean texts become exceptions, beside the
    given phrases.  Rows without text or label don't count.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")) \
        .filter("text is not null and label is not null")
    share = min(1.0, sample_texts / max(1, rows.count()))
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000) \
        .select("text", "label").distinct()  # copies are no further evidence

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = set(fold(text).split())
                seen[label == 1].update({w[:n] for w in words for n in PREFIX if n <= len(w)} | {f"{w} " for w in words})
        terms = [t for t in seen[0].keys() | seen[1].keys()]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64())
                                                                         for c in seen)], names=["term", "clean", "toxic"])

    counts = stored(drawn.mapInArrow(count, "term string, clean long, toxic long").groupBy("term") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "term-counts")
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    enters = ~F.col("term").endswith(" ") | (F.length("term") <= PREFIX[0])
    entries = counts.filter(enters & (F.col("toxic") >= min_texts) & (rate >= min_rate)).collect()
    terms: dict[str, float] = {}
    for row in sorted(entries, key=lambda r: (len(r.term), r.term)):
        if not any(row.term[:n] in terms for n in PREFIX):
            terms[row.term] = math.log((row.toxic + 0.5) / (row.clean + 0.5))
    begins = F.lit(False)
    for n in PREFIX:
        begins |= F.substring("term", 1, n).isin([t for t in terms if len(t) == n])
    harmless = counts.filter(F.col("term").endswith(" ") & begins & (F.col("clean") >= min_texts) & (rate < 0.5)).collect()
    lexicon = Lexicon(terms, tuple(sorted({*exceptions, *(r.term.strip() for r in harmless)})), 1.0)
    return lexicon._replace(even=_even_density(drawn, lexicon))


def _even_density(drawn: DataFrame, lexicon: Lexicon) -> float:
    """The density that separates the sample's toxic texts from its clean ones with the fewest errors."""
    density = F.pandas_udf(lambda texts: _densities(texts, lexicon), "double")
    rows = np.array([(r.density, r.label == 1) for r in drawn.select(density("text").alias("density"), "label").collect()])
    if not len(rows) or not rows[:, 1].any():
        return 1.0
    rows = rows[np.argsort(rows[:, 0])]
    values, first = np.unique(rows[:, 0], return_index=True)
    missed = np.concatenate(([0], np.cumsum(rows[:, 1])))[first]  # toxic texts below each value
    errors = missed + (1 - rows[:, 1])[::-1].cumsum()[::-1][first]
    errors[values <= 0] = len(rows)  # a text without any match is never likely toxic
    best = int(np.argmin(errors))
    return float((values[best] + values[max(0, best - 1)]) / 2) or 1.0


def _densities(texts: pd.Series, lexicon: Lexicon) -> pd.Series:
    automaton = _automaton(lexicon)
    return pd.Series([_density(automaton, t) for t in texts], dtype="float64")


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column, 0.5 at the lexicon's even density; null and empty texts score 0."""
    density = F.pandas_udf(lambda texts: _densities(texts, lexicon), "double")(text)
    return density / (density + F.lit(lexicon.even))

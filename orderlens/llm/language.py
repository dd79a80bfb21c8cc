"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is compressed with
every dictionary, and the language whose dictionary makes it smallest wins.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numerals other than digits, such as fractions and Roman ones, which patterns take for letters.
NUMERALS = {chr(c): " " for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("No", "Nl")}
NO_LETTERS = re.compile(r"[\W\d_]+")
#: Texts are compressed in blocks of so many bytes, so that all of a long text meets the dictionary.
BLOCK_BYTES = 512
UNDETERMINED = "und"


def letters_of(text: str | None) -> str:
    """The words in lower case with single spaces; digits, signs and layout say little about a language."""
    lowered = (text or "").lower()
    if not NUMERALS.keys().isdisjoint(lowered):
        lowered = lowered.translate(str.maketrans(NUMERALS))
    return NO_LETTERS.sub(" ", lowered).strip()


def fit_languages(docs: DataFrame, sample_texts: int = 150, most_chars: int = 20_000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language, the most frequent language first, from a bounded sample.

    About ``sample_texts`` labelled texts of each language are taken whole by the hash of
    their id, from those of up to ``most_chars`` characters; this is all that reaches the
    driver.  Rows without text or language don't count.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .filter(F.col("lang").isNotNull() & F.length("text").between(1, most_chars))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / n))])
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in drawn.select("id", "lang", "text").orderBy("id", "text").collect():
        texts[row.lang].append(letters_of(row.text))
    return {lang: " ".join(own).encode() for lang, own in texts.items() if any(own)}


def language_of(text: Column, dictionaries: dict[str, bytes], level: int = 6) -> Column:
    """Struct of ``lang`` and ``margin`` for a text column.

    ``margin`` is the share of bytes that the best dictionary saves over the second
    best, 0 to 1 (1 if there is one language only); of equal ones, the first wins.  Null texts and texts without a
    letter are ``und`` with margin 0; so is every text if there are no dictionaries.
    """

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for lang, content in dictionaries.items():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            coders.append((lang, zstandard.ZstdCompressor(level=level, dict_data=raw, write_content_size=False)))
        for texts in batches:
            yield pd.DataFrame([_smallest(t, coders) for t in texts], columns=["lang", "margin"])

    return F.pandas_udf(identify, "lang string, margin double")(text)


def _smallest(text: str | None, coders: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    data = letters_of(text).encode()
    if not coders or not data:
        return UNDETERMINED, 0.0
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in coders]
    least, *others = sorted(sizes)
    return coders[sizes.index(least)][0], 1 - least / others[0] if others else 1.0

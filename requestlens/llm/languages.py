"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector: the first is rotated twice, the second once, and the
three are multiplied. The sum over a text is its profile, and a language's
prototype is the sum over its texts. A text has the language whose prototype
points most nearly in the same direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of the vectors.
DIMENSIONS = 1024
#: Letters are told apart by their code point modulo this; 0 stands for anything between words.
LETTERS = 1024
UNKNOWN = "und"
#: Texts are profiled in groups of about this many characters and at most so many texts,
#: and so many trigrams at once, which bounds the tables in memory in any script.
_GROUP_CHARS = 1_000_000
_GROUP_TEXTS = 1024
_TRIGRAMS = 8192


def letter_vectors(seed: int = 1) -> np.ndarray:
    """A random vector of +1 and -1 for each letter."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def trigram_vectors(trigrams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The bound vectors of trigrams, given as numbers in base ``LETTERS``."""
    a, b, c = trigrams // LETTERS**2, trigrams // LETTERS % LETTERS, trigrams % LETTERS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


_IS_LETTER = np.zeros(0x110000, dtype=bool)


def _is_letter() -> np.ndarray:
    if not _IS_LETTER.any():
        _IS_LETTER[[c for c in range(0x110000) if chr(c).isalpha()]] = True
    return _IS_LETTER


def text_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different trigrams of the texts, and for each occurrence its trigram's place and its text.

    Upper case counts as lower case. Everything between two words counts as one
    gap, as do a text's start and end.
    """
    joined = "\0".join(["", *[t.lower().replace("\0", " ") for t in texts], ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.cumsum(codes == 0) - 1
    letter = _is_letter()[codes]
    # Of a run without letters only the first character stays; a text's own letters never touch the next text's.
    stays = letter | np.concatenate(([True], letter[:-1]))
    ids = np.where(letter, codes % (LETTERS - 1) + 1, 0)[stays].astype(np.int64)
    row = row[stays]
    if len(ids) < 3:
        return (np.zeros(0, np.int64),) * 3
    alphabet, small = np.unique(ids, return_inverse=True)
    n = len(alphabet)
    keys = (small[:-2] * n + small[1:-1]) * n + small[2:]
    real = ids[1:-1] > 0
    keys, row = keys[real], row[1:-1][real]
    seen = np.zeros(n**3, dtype=bool) if n <= 400 else None
    if seen is None:
        found, columns = np.unique(keys, return_inverse=True)
    else:
        seen[keys] = True
        found = np.flatnonzero(seen)
        columns = (np.cumsum(seen) - 1)[keys]
    trigrams = (alphabet[found // n**2] * LETTERS + alphabet[found // n % n]) * LETTERS + alphabet[found % n]
    return trigrams, columns, row


def profiles(texts: list[str], owners: np.ndarray, count: int, letters: np.ndarray) -> np.ndarray:
    """The summed vectors of all trigrams of each owner's texts; ``owners`` has the number of each text's owner."""
    trigrams, columns, row = text_trigrams(texts)
    total = np.zeros((count, DIMENSIONS), np.float32)
    if len(trigrams) > _TRIGRAMS:
        order = np.argsort(columns, kind="stable")
        columns, row = columns[order], row[order]
    for start in range(0, len(trigrams), _TRIGRAMS):
        part = trigrams[start : start + _TRIGRAMS]
        here = slice(None)
        if len(trigrams) > _TRIGRAMS:
            here = slice(*np.searchsorted(columns, (start, start + len(part))))
        cells = owners[row[here]] * len(part) + columns[here] - start
        counts = np.bincount(cells, minlength=count * len(part)).reshape(count, -1).astype(np.float32)
        total += counts @ trigram_vectors(part, letters).astype(np.float32)
    return total


def _groups(texts: list[str]) -> Iterator[slice]:
    """Slices of the texts, each with a bounded number of texts and about as many characters."""
    start, chars = 0, 0
    for end, text in enumerate(texts, 1):
        chars += len(text)
        if chars >= _GROUP_CHARS or end - start >= _GROUP_TEXTS or end == len(texts):
            yield slice(start, end)
            start, chars = end, 0


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """The summed profile of each language in ``docs`` (text, lang).

    Each task sums its own texts first, so what is gathered is one vector per
    language. Rows without a text or a language are left out.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, total = letter_vectors(), {}
        for batch in batches:
            texts, langs = batch["text"].tolist(), batch["lang"].to_numpy()
            for part in _groups(texts):
                names, member = np.unique(langs[part].astype(str), return_inverse=True)
                for name, vector in zip(names, profiles(texts[part], member, len(names), letters)):
                    total[name] = total.get(name, 0) + vector.astype(np.float64)
        yield pd.DataFrame(
            {
                "lang": [name for name in total for _ in range(DIMENSIONS)],
                "at": [k for _ in total for k in range(DIMENSIONS)],
                "value": [x for vector in total.values() for x in vector],
            }
        ).astype({"lang": "object", "at": "int32", "value": "float64"})

    rows = (
        docs.filter("text IS NOT NULL AND lang IS NOT NULL")
        .select("text", F.col("lang").cast("string"))
        .mapInPandas(sums, "lang string, at int, value double")
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .toPandas()
        .sort_values(["lang", "at"])
    )
    return {lang: part["value"].to_numpy() for lang, part in rows.groupby("lang")}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs`` (text).

    ``score`` is the cosine between the text's profile and the nearest
    prototype, from 0 to 1; equally near prototypes are taken in the order of
    their names. A null text or one without letters gets ``und`` and 0, as does
    every text if there are no prototypes. Columns of ``docs`` with these two
    names are replaced.
    """
    names = sorted(prototypes)
    directions = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names])
    directions = directions.reshape(len(names), DIMENSIONS).astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_vectors()
        for batch in batches:
            texts = batch.fillna("").tolist()
            best = np.full(len(texts), UNKNOWN, dtype=object)
            score = np.zeros(len(texts))
            for part in _groups(texts):
                if not names:
                    continue
                size = part.stop - part.start
                found = profiles(texts[part], np.arange(size), size, letters)
                norms = np.linalg.norm(found, axis=1)
                cosines = found @ directions.T / np.maximum(norms, 1e-9)[:, None]
                some = [any(map(str.isalpha, text)) for text in texts[part]]
                best[part] = np.where(some, np.array(names, object)[cosines.argmax(axis=1)], UNKNOWN)
                score[part] = np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0)
            yield pd.DataFrame({"lang_pred": best, "score": score})

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*[F.col(f"`{c}`") for c in columns], nearest("text").alias("_nearest")).select(
        *[F.col(f"`{c}`") for c in columns], "_nearest.*"
    )

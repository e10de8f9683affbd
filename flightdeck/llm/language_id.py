"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier weighs
the byte trigrams of a text for the languages whose bit is 1 against the others.
A text's bits are then compared with all codewords. How much a bit counts for a
language depends on how clearly that language answers it (loss-weighted
decoding), and the language with the smallest loss wins.

The classifiers need nothing but trigram counts by language, which Spark sums
over all labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 13  # hashed trigrams
_WORD_SIGN = re.compile(r"[^\W\d_]")  # letters, and signs such as ½ that are none
# ASCII letters and the bytes of all other characters stay, the rest separates words.
_KEPT = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of some script."""
    return any(sign.group().isalpha() for sign in _WORD_SIGN.finditer(text or ""))


def _trigrams(text: str) -> np.ndarray:
    """The hash bucket of each trigram of bytes of the lower-cased text."""
    data = np.frombuffer(b"  " + text.lower().encode().translate(_KEPT) + b" ", np.uint8)
    data = data.astype(np.uint32)
    joined = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - 13)


def _codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: every split for up to 7, else random splits."""
    if languages <= 7:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
    else:
        count = 16 * int(np.ceil(np.log2(languages)))
        bits = np.random.default_rng(0).permuted(
            np.tile(np.arange(languages)[:, None] % 2, count), axis=0
        )
    return 2.0 * bits - 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # language by bit
    weights: np.ndarray  # trigram by bit
    clarity: np.ndarray  # language by bit: the mean answer of that language's texts
    sharpness: float = 12.0
    least_margin: float = 0.05

    def predict(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """Columns lang_pred, score (0 to 1) and ambiguous (two codewords are about as near)."""
        rows = [self._predict(text) for text in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    def _predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        counts = np.bincount(_trigrams(text), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        answers = counts[seen] @ self.weights[seen] / counts.sum()
        share = np.abs(self.clarity) / np.abs(self.clarity).sum(axis=1, keepdims=True)
        agreement = self.codewords * answers / np.maximum(np.abs(self.clarity), 1e-9)
        losses = (share * np.maximum(0, 1 - agreement)).sum(axis=1)
        order = np.argsort(losses, kind="stable")
        chances = np.exp(-self.sharpness * (losses - losses[order[0]]))
        close = losses[order[1]] - losses[order[0]] < self.least_margin
        return self.languages[order[0]], float(1 / chances.sum()), bool(close)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) that have both.

    Of the driver's memory, this takes one count for each language and trigram
    bucket. Without labelled rows, every text is unknown.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += np.bincount(_trigrams(text.as_py()), minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                ["lang", "bucket", "n"],
            )

    rows = (
        labelled.select("text", "lang")
        .where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"].astype(int)] += rows["n"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    codewords = _codewords(len(languages))
    ones, zeros = codewords.T > 0, codewords.T < 0
    mean = lambda bits: bits @ shares / np.maximum(bits.sum(axis=1, keepdims=True), 1)
    weights = (np.log(mean(ones)) - np.log(mean(zeros))).T if len(languages) > 1 else shares.T[:, :0]
    return LanguageModel(languages, codewords, weights, shares @ weights)


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct of lang_pred, score and ambiguous for each text.

    A null text and one without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text)

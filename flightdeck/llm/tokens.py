"""Encoding columns of text with a public tokenizer, an Arrow batch at a time.

A tokenizer spends most of its time on words it has met before. The encoder
here cuts each text before single spaces and between a letter and a full stop
or comma, where no token can reach across, lets the ``tokenizers`` library encode each distinct piece once, and puts the
ids of a text together from its pieces with Arrow. The ids are those of a call
on the whole text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces remembered by a Python worker, about 200 bytes each; a full memory starts anew.
REMEMBERED_PIECES = 250_000
# Bytes of text encoded at once.
SLICE_BYTES = 4 << 20
# A space inside a longer run of white space: the run is one token, so it must not be cut.
_SPACE = r"[\s\v\x{1C}-\x{1F}\x{85}\p{Z}]"
# Special tokens are matched in the text as written. Such texts are encoded in one call.
_UNCUTTABLE = rf"{_SPACE} (?:{_SPACE}|$)|\x{{1F}}|<\|"

_encoders: dict[str, TokenEncoder] = {}


class TokenEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._lowers = "Lowercase" in str(json.loads(self._tokenizer.to_str())["normalizer"])
        self._known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> TokenEncoder:
        """The encoder of this Python worker for a tokenizer file."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(cuts, cuts[1:]) for ids in self._encode(texts.slice(a, b - a))]

    def _encode(self, texts: pa.Array) -> list[bytes]:
        whole = pc.match_substring_regex(texts, _UNCUTTABLE).to_numpy(zero_copy_only=False)
        marked = pc.replace_substring(pc.if_else(pa.array(whole), "", texts), " ", "\x1f ")
        marked = pc.replace_substring_regex(marked, r"(\p{L})([.,])", "\\1\x1f\\2")
        if self._lowers:
            marked = pc.ascii_lower(marked)
        pieces = pc.split_pattern(marked, "\x1f")
        ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pc.dictionary_encode(pieces.flatten())
        ids = pa.array(self._pieces(coded.dictionary.to_pylist()), pa.large_binary())
        ids = ids.take(coded.indices)
        data = memoryview(ids.buffers()[2] or b"")
        cuts = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, 8 * ids.offset)[ends]
        found = [bytes(data[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for i in np.flatnonzero(whole).tolist():
            encoding = self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False)
            found[i] = np.array(encoding.ids, "<u4").tobytes()
        return found

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        known = self._known
        new = [piece for piece in pieces if piece not in known]
        if new:
            encoding = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            owner = np.array(encoding.word_ids, np.int64)
            ends = (4 * np.searchsorted(owner, np.arange(len(new)), "right")).tolist()
            start = 0
            for piece, end in zip(new, ends):
                known[piece] = ids[start:end]
                start = end
        return [known[piece] for piece in pieces]

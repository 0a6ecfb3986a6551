"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

The library spends most of its time on words it has seen before.  This module
cuts texts where the tokenizer itself always cuts, lets the library encode
each distinct piece once per worker, and joins the ids with Arrow and numpy.
The ids are those that the library gives for the whole text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

_MARK = "\x01"  # stands between pieces that are encoded together
_SPACE = "\u0120"  # how byte-level vocabularies write a leading space
_JOINED = 4000  # pieces encoded in one call

# Pieces of letters and signs that every normaliser leaves alone; digits, apostrophes and rarer letters are left to the library.
_PLAIN_WORDS = "^[!-&(-/:-~\u00df-\u00f6\u00f8-\u00ff]+$"
_PLAIN_SPACED = "^ S+(\nS+)*$".replace("S", "[!-&(-/:-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]")

# For each byte: the character that stands for it in byte-level vocabularies, and whether it is a space, a line break, a sign or a letter.
_VISIBLE = np.r_[33:127, 161:173, 174:256]
_CHARACTERS = np.zeros(256, "<u4")
_CHARACTERS[_VISIBLE] = _VISIBLE
_CHARACTERS[np.setdiff1d(np.arange(256), _VISIBLE)] = 256 + np.arange(256 - _VISIBLE.size)
_KINDS = np.array([0 if b == 32 else 1 if b == 10 else 3 if b > 127 or chr(b).isalpha() else 2 for b in range(256)], np.uint8)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """The ids of a text; the library takes a fifth less time where it needn't note the characters behind each."""
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``ids`` cut at ``bounds``, as one binary value each."""
    return pa.Array.from_buffers(pa.large_binary(), bounds.size - 1, [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(ids)])


class TextEncoder:
    """Encodes texts with one vocabulary file.

    Two kinds of tokenizer are supported: those that drop white space and fold
    case, and byte-level ones in which a word takes the single space before it.
    Both part letters from signs, and a line break between words stands alone.
    Pieces that were met are kept, up to twice ``limit``; then the half that was met least is forgotten, since most never
    return.  What is forgotten changes the time taken and no result.
    """

    def __init__(self, path: str, limit: int = 100_000):
        self._tokenizer = Tokenizer.from_file(path)
        # A text that names one of the vocabulary's own signs, such as an end mark, is encoded whole.
        self._signs = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._keeps_space = bool(self._piece(" ").size)
        separator = self._piece(f" {_MARK}")
        self._mark_id, self._mark_tokens = separator[-1], separator.size
        # Plain pieces skip the normaliser; one token of each word or piece shows where it ends or begins.
        self._words = Tokenizer(self._tokenizer.model)
        self._words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._edge = np.zeros(self.vocabulary_size, bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._edge[i] = token.startswith(_SPACE) if self._keeps_space else token.endswith("</w>")
        self._limit = limit
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        self._met = np.zeros(0, np.int64)

    def _piece(self, text: str) -> np.ndarray:
        return _ids(self._tokenizer, text)

    def _whole(self, text: str) -> bytes:
        """The ids that the library gives for a whole text."""
        self._tokenizer.encode_special_tokens = False
        ids = self._piece(text)
        self._tokenizer.encode_special_tokens = True
        return ids.tobytes()

    def _splits_here(self, piece: str) -> bool:
        """False if the tokenizer would join the piece's leading space to more white space."""
        return not self._keeps_space or piece[:1] != " " or (len(piece) > 1 and not piece[1].isspace())

    def _learn_plain(self, pieces: pa.Array) -> pa.Array:
        """The ids of pieces of letters and signs, which are parted here instead of by the library."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kinds = _KINDS[data]
        begins = np.ones(data.size, bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 0)
        begins[offsets[:-1]] = True
        ids = _ids(self._words, np.insert(_CHARACTERS[data], np.flatnonzero(begins), 32).tobytes().decode("utf-32-le"))
        edges = np.flatnonzero(self._edge[ids])
        if self._keeps_space:
            bounds = np.append(edges, ids.size)
        else:
            bounds = np.append(0, edges[np.cumsum(begins)[offsets[1:] - 1] - 1] + 1)
        if bounds.size != offsets.size:
            raise ValueError("the vocabulary does not tell where words begin")
        return _binary(ids, bounds)

    def _learn_others(self, pieces: list[str]) -> pa.Array:
        """The ids of any pieces; null for one that the tokenizer would join to its neighbours."""
        found: dict[str, bytes | None] = {}
        others = []
        for piece in pieces:
            if not self._splits_here(piece):
                found[piece] = None
            elif _MARK in piece or (self._keeps_space and piece[:1] != " "):
                found[piece] = self._piece(piece).tobytes()
            else:
                others.append(piece)
        between = f" {_MARK}" if self._keeps_space else f" {_MARK} "
        for i in range(0, len(others), _JOINED):
            group = others[i : i + _JOINED]
            ids = self._piece(between.join(group) + between)
            start = 0
            for piece, end in zip(group, np.flatnonzero(ids == self._mark_id).tolist(), strict=True):
                found[piece] = ids[start : end + 1 - self._mark_tokens].tobytes()
                start = end + 1
        return pa.array([found[p] for p in pieces], pa.large_binary())

    def _learn(self, pieces: pa.Array) -> pa.Array:
        plain = pc.match_substring_regex(pieces, _PLAIN_SPACED if self._keeps_space else _PLAIN_WORDS)
        easy, others = pieces.filter(plain), pieces.filter(pc.invert(plain))
        ids = [self._learn_plain(easy.slice(i, _JOINED)) for i in range(0, len(easy), _JOINED)]
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([*ids, self._learn_others(others.to_pylist())]).take(pa.array(place))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces, each of which is learned if it is not known."""
        at = pc.index_in(pieces, value_set=self._known)
        new = at.is_null()
        fresh = pieces.filter(new)
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[new.to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(fresh))
        self._known = pa.concat_arrays([self._known, fresh])
        self._known_ids = pa.concat_arrays([self._known_ids, self._learn(fresh)])
        self._met = np.append(self._met, np.zeros(len(fresh), np.int64))
        self._met[place] += 1
        found = self._known_ids.take(pa.array(place))
        if len(self._known) > 2 * self._limit:
            kept = np.argsort(-self._met, kind="stable")[: self._limit]
            self._known, self._known_ids = self._known.take(pa.array(kept)), self._known_ids.take(pa.array(kept))
            self._met = self._met[kept] // 2
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; a null text is empty."""
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        for sign in [*self._signs, *(["\x00"] if self._keeps_space else [])]:
            whole |= pc.match_substring(texts, sign).to_numpy(zero_copy_only=False)
        if self._keeps_space:
            pieces = pc.split_pattern(pc.replace_substring(texts, " ", "\x00 "), "\x00")
        else:
            pieces = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        offsets = pieces.offsets.to_numpy().astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        offsets -= offsets[0]
        found = self._recall(coded.dictionary.cast(pa.string()))
        if found.null_count:
            glued = found.is_null().to_numpy(zero_copy_only=False)
            inside = np.concatenate([[0], np.cumsum(glued[coded.indices.to_numpy()])])
            whole |= inside[offsets[1:]] > inside[offsets[:-1]]
        ids = found.take(coded.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[: len(ids) + 1][offsets]
        data = memoryview(data or b"")
        if whole.any():
            parts = [self._whole(texts[i].as_py()) if whole[i] else data[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
            return np.frombuffer(b"".join(parts), "<u4"), np.array([len(p) for p in parts], np.int64) // 4
        return np.frombuffer(data[: bounds[-1]], "<u4"), np.diff(bounds) // 4


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file; it lives as long as the Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
    return TextEncoder(path)


def append_id(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each text's own."""
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False), counts + 1

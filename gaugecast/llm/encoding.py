"""Encoding whole texts with public vocabularies, quickly and in bounded memory.

Both byte-level vocabularies cut a text before every white space that follows other
text, and between a letter and a full stop or comma.  Cutting there first changes no
token, so a text becomes a list of short units, each distinct unit is encoded once
per worker, and the ids of a text are put together with array operations.  Other
tokenizers get whole texts in batches of bounded size.
"""

from __future__ import annotations

import ctypes
import json
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa

from gaugecast.llm.words import SEPARATOR, TextBlock, per_group

BATCH_BYTES = 4 << 20
CACHE_BYTES = 128 << 20
UNIT_BYTES = 200  # that a cached unit takes besides its characters and ids

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord("."), ord(",")]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Byte-level vocabularies write bytes that don't print as the characters from 256 on.
_UNPRINTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = {byte: 256 + k for k, byte in enumerate(_UNPRINTED)}


def unit_offsets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a block begin (and its end), and how many precede each document."""
    data, n = block.data, len(block.data)
    space = SEPARATOR[data]
    before = data[:-1]
    two = np.zeros(max(n - 1, 0), bool)  # ends a two-byte character that is no space
    two[1:] = (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    letter = _LETTER[before]
    letter[1:] |= (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    plain = (before > 0x20) & (before < 0x7F)
    cut = np.zeros(n + 1, bool)
    cut[1:n] = (space[1:] & (plain | two)) | (_STOP[data[1:]] & letter)
    cut[block.offsets] = True
    at = np.flatnonzero(cut)
    return at, np.searchsorted(at, block.offsets)


def units(block: TextBlock, offsets: np.ndarray, lower: bool = False) -> pa.DictionaryArray:
    data = _LOWER[block.data] if lower and b"<|" not in block.data.tobytes() else block.data
    column = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return column.dictionary_encode()


_held: dict[tuple[str, str], Any] = {}


def held(kind: str, path: str, build: Callable[[], Any]) -> Any:
    """What ``build`` makes of a vocabulary file, kept by this worker until another is wanted."""
    if (kind, path) not in _held:
        free_memory()
        _held[kind, path] = build()
        release_memory()  # reading a vocabulary file takes much more than what is kept of it
    return _held[kind, path]


def free_memory() -> None:
    """Drops the vocabulary that this worker holds and returns freed memory to the system.

    Workers outlive their tasks, so tasks that need no vocabulary call this.
    """
    _held.clear()
    release_memory()


def release_memory() -> None:
    """Returns freed memory to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory otherwise
    if trim is not None:
        trim(0)


class UnitCache:
    """Token ids of the units seen so far by this worker, dropped when they take too much memory."""

    def __init__(self, encode):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.size = 0
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, distinct: list[str]) -> np.ndarray:
        """The slot of each distinct unit, after encoding those not met before."""
        if self.size > CACHE_BYTES:
            self.clear()
        new = [u for u in distinct if u not in self.slots]
        if new:
            found = self.encode(new)
            length = np.fromiter(map(len, found), np.int64, len(new))
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(length.sum()))
            begin = len(self.ids) + np.cumsum(length) - length
            self.size += UNIT_BYTES * len(new) + 4 * sum(map(len, new)) + 4 * len(ids)
            self.slots.update(zip(new, range(len(self.begin), len(self.begin) + len(new))))
            self.begin = np.concatenate([self.begin, begin])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))


def gather(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenates ``values[begin[i] : begin[i] + length[i]]`` for all ``i``."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(begin - (ends - length), length) + np.arange(total)]


class Encoder:
    """A vocabulary file of the tokenizers (``.json``) or sentencepiece (``.model``) library."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self.size, self.by_unit, self.lower = model.get_piece_size(), False, False
        else:
            from tokenizers import Tokenizer

            with open(path, encoding="utf-8") as file:
                config = json.load(file)
            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.size = model.get_vocab_size()
            self.by_unit, self.lower = _cuts_at_spaces(config)
            self._merge = model.model.tokenize
        self.cache = UnitCache(self._encode_units)

    def _encode_units(self, distinct: list[str]) -> list[list[int]]:
        """Single words go straight to the vocabulary's merges, other units through all steps."""
        found: list[list[int] | None] = []
        for unit in distinct:
            word = unit[1:] if unit[:1] == " " else unit
            if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                if self.lower:
                    word = word.lower()
                elif len(word) < len(unit):
                    word = unit
                found.append([t.id for t in self._merge(word.encode().decode("latin-1").translate(_BYTE_NAMES))])
            else:
                found.append(None)
        rest = iter(self._encode([u for u, f in zip(distinct, found) if f is None]))
        return [next(rest) if f is None else f for f in found]

    def _slots(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        at, firsts = unit_offsets(block)
        own = units(block, at, self.lower)
        return self.cache.look_up(own.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(own.indices)], firsts

    def counts(self, block: TextBlock) -> np.ndarray:
        """Tokens of each text of a block."""
        if not self.by_unit:
            return np.array([len(x) for x in self._encode(_texts(block))], np.int64)
        slots, firsts = self._slots(block)
        return per_group(self.cache.length[slots], firsts)

    def ids(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block, and how many each text has."""
        if not self.by_unit:
            found = self._encode(_texts(block))
            return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)
        slots, firsts = self._slots(block)
        length = self.cache.length[slots]
        return gather(self.cache.ids, self.cache.begin[slots], length), per_group(length, firsts)


def _texts(block: TextBlock) -> list[str]:
    data = block.data.tobytes()
    return [data[a:b].decode("utf-8") for a, b in zip(block.offsets[:-1], block.offsets[1:])]


def _cuts_at_spaces(config: dict) -> tuple[bool, bool]:
    """Whether a tokenizer's tokens never cross our cuts, and whether it lower-cases."""
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or not t["content"].startswith("<|") or set(t["content"]) & set(" .,") for t in config["added_tokens"]):
        return False, False
    before, normalizer = config["pre_tokenizer"] or {}, config["normalizer"]
    if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and normalizer is None:
        return True, False
    steps = before.get("pretokenizers", [])
    words_only = [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["use_regex"]
    normal = [s["type"] for s in (normalizer or {}).get("normalizers", [])]
    words_only = words_only and steps[0]["pattern"] == {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
    return (True, True) if words_only and normal == ["NFC", "Replace", "Lowercase"] else (False, False)


def encoder(path: str) -> Encoder:
    """The encoder of this worker for a vocabulary file."""
    return held("encoder", path, lambda: Encoder(path))

"""Token ids of many texts, with every distinct word encoded once."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

KEPT_WORDS = 1_000_000
LONGEST_KEPT = 48  # characters; with KEPT_WORDS this bounds the memory of a worker
RUN = 1 << 21  # characters that are encoded at a time

WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# What a byte of UTF-8 is to the places where a text may be cut.  LATIN ends À to ÿ after the byte C3.  White space beyond
# ASCII starts with a WIDE byte and goes on with an UNSURE one; other characters that do so count as white space too.
LETTER, LATIN, STOP, VISIBLE, WIDE, UNSURE = 1, 2, 4, 8, 16, 32
KINDS = bytes(
    LETTER * (chr(x).isalpha() and x < 128) | LATIN * (128 <= x < 192 and x not in (0x97, 0xB7)) | STOP * (x in b" ,.;:!?\n")
    | VISIBLE * (32 < x < 127 or x > 0xC2 and x not in (0xE1, 0xE2, 0xE3)) | WIDE * (x in (0xC2, 0xE1, 0xE2, 0xE3))
    | UNSURE * (x in (0x80, 0x81, 0x85, 0x9A, 0xA0)) for x in range(256))

# Byte-level vocabularies write a byte as the character of its number where that is visible, and number the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _VISIBLE)}


def _as_bytes(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_NAMES)


# What a tokenizer may do to a run of letters before its model sees it.
FORMS = (_as_bytes, lambda word: _as_bytes(word.strip().lower()))


def runs_of(texts: list[str], size: int = RUN) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``size`` characters each, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if texts:
        yield slice(start, len(texts))


def parts_of(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into parts, and where among them each text starts, with their count at the end.

    A cut lies between a letter and a blank, a common mark or the end of a line, before a
    single blank with a visible character after it, and after a single end of line between two.
    """
    _, bounds, data = pa.array(texts, pa.large_string()).buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1)
    raw = np.frombuffer(data or b"", np.uint8, bounds[-1])
    kinds = np.frombuffer(raw.tobytes().translate(KINDS), np.uint8)
    letter, visible = kinds & LETTER > 0, kinds & VISIBLE > 0
    letter[1:] |= (raw[:-1] == 0xC3) & (kinds[1:] & LATIN > 0)
    visible[:-1] |= (kinds[:-1] & WIDE > 0) & (kinds[1:] & UNSURE == 0)
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = letter[:-1] & (kinds[1:] & STOP > 0)
    cut[2:-1] |= (visible | letter)[:-2] & (raw[1:-1] == ord("\n")) & visible[2:]
    visible[bounds[bounds < len(raw)]] = False  # a blank that ends a text has nothing after it
    cut[:-2] |= (raw[:-1] == ord(" ")) & visible[1:]
    cut[bounds] = True
    at = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), data or pa.py_buffer(b"")])
    return parts, np.searchsorted(at, bounds)


class Encoder:
    """Token ids of texts as bytes, unsigned 32-bit little-endian.

    With ``by_word``, for tokenizers that never join letters with marks, nor anything across a blank but that
    blank with the word after it, texts are cut into parts (``parts_of``), and those known are looked up, once per call.
    Up to KEPT_WORDS parts, none longer than LONGEST_KEPT, are kept between calls.
    """

    _kept: dict[tuple, "Encoder"] = {}

    def __init__(self, path: str, by_word: bool = False):
        from tokenizers import Tokenizer

        self._tokenizer, self._by_word, self._words = Tokenizer.from_file(path), by_word, {}
        probes = [" Probe", "Übung", " naïve"]
        self._form = next((f for f in FORMS if self._from_model(probes, f) == self._encode(probes)), None)

    @classmethod
    def of(cls, path: str, by_word: bool = False) -> "Encoder":
        """The encoder of this Python worker, so that its words outlast a task."""
        if (path, by_word) not in cls._kept:
            cls._kept[path, by_word] = cls(path, by_word)
        return cls._kept[path, by_word]

    def _from_model(self, words: list[str], form: Callable[[str], str]) -> list[bytes]:
        tokenize, found = self._tokenizer.model.tokenize, []
        for word in words:
            ids = [x.id for x in tokenize(form(word))]
            found.append(struct.pack(f"<{len(ids)}I", *ids))
        return found

    def _encode_new(self, parts: list[str]) -> dict[str, bytes]:
        """Runs of letters go straight to the tokenizer's model, which is three times as fast."""
        words = [x for x in parts if WORD.fullmatch(x)] if self._form else []
        others = list(set(parts).difference(words))
        return dict(zip(words + others, self._from_model(words, self._form) + self._encode(others)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return self._encode(texts)
        parts, first = parts_of(texts)
        parts = parts.dictionary_encode()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._words.get, words))
        new, made = [word for word, known in zip(words, ids) if known is None], {}
        for start in range(0, len(new), 10_000):
            made |= self._encode_new(new[start:start + 10_000])
        if made:
            ids = [made[word] if known is None else known for word, known in zip(words, ids)]
            self._words.update(x for x in made.items() if len(x[0]) <= LONGEST_KEPT)
        found = pa.array(ids, pa.large_binary()).take(parts.indices)
        if len(self._words) > KEPT_WORDS:
            self._words = {}
        _, ends, data = found.buffers()
        ends, data = np.frombuffer(ends, np.int64, len(found) + 1)[first].tolist(), memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

"""Token ids of whole batches of texts with a vocabulary that splits at words."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from civicflow.llm import textbytes as tb

WORD_VOCABULARY = "word_bpe_49k.json"

# A piece of these characters alone is split here just as the vocabulary's own
# rules split it: contractions, runs of letters, single digits, other runs.
_PLAIN = re.compile(r"[!-~¡-©«-±´¶-¸»¿-ÿŒœ‐-‧…€]*\Z")
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿœ]+|[0-9]|[^a-zß-öø-ÿœ0-9]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class WordEncoder:
    """Encodes each distinct piece between white space once, and looks up the
    ids of all others by their hash.

    The ids equal those that ``tokenizers`` gives for the whole text: this
    vocabulary drops white space, never joins what it parts, and marks the
    last id of each word. ``plain_specials`` treats the names of special
    tokens as ordinary text."""

    #: Remembered pieces (about 25 bytes each); beyond it the memory starts anew.
    PIECES = 6_000_000

    def __init__(self, path: str, plain_specials: bool = False):
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = plain_specials
        # For words that are lower-case and split already.
        self._words = Tokenizer(self._whole.model)
        self._words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self._whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence = np.zeros_like(self.ends_word)
        for piece, number in vocabulary.items():
            self.ends_word[number] = piece.endswith("</w>")
            self.ends_sentence[number] = piece.endswith("</w>") and piece[0] in ".!?"
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of pieces without white space, all as one array, and where
        those of each piece start and how many they are."""
        words, sizes, others = [], [], []
        for k, piece in enumerate(pieces):
            if _PLAIN.match(piece) and "<|" not in piece:
                own = _WORD.findall(piece.lower())
                words += own
                sizes.append(len(own))
            else:
                sizes.append(0)
                others.append(k)
        ids = [np.zeros(0, np.uint32)]
        for i in range(0, len(words), 20_000):
            encoded = self._words.encode_batch_fast([" ".join(words[i:i + 20_000])], add_special_tokens=False)
            ids.append(np.array(encoded[0].ids, np.uint32))
        ids = np.concatenate(ids)
        ends = np.concatenate(([0], np.flatnonzero(self.ends_word[ids]) + 1))
        bounds = ends[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
        starts, counts = bounds[:-1].copy(), np.diff(bounds)
        found = [np.array(self._whole.encode(pieces[k], add_special_tokens=False).ids, np.uint32) for k in others]
        counts[others] = [len(x) for x in found]
        starts[others] = len(ids) + np.cumsum(counts[others]) - counts[others]
        return np.concatenate((ids, *found)), starts, counts

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, starts, counts = self._encode_pieces(pieces)
        starts += len(self._ids)
        self._ids = np.concatenate((self._ids, ids))
        # Both runs of hashes are in order, so the new ones are slipped in.
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, starts)
        self._counts = np.insert(self._counts, at, counts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the texts in a byte buffer, all as one array."""
        starts, ends, first = tb.words(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes = tb.SubstringHash(tb.LOWER[data]).of(starts, ends)
        # Letter case matters in special tokens alone, which begin with "<|".
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        if len(marks):
            special = np.unique(np.searchsorted(starts, marks, "right") - 1)
            hashes[special] = tb.SubstringHash(data).of(starts[special], ends[special])
        kinds, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > self.PIECES:
            self._forget()
        at = np.searchsorted(self._hashes, kinds)
        new = np.ones(len(kinds), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != kinds[inside]
        if new.any():
            raw = data.tobytes()
            own = example[new]
            self._learn(kinds[new], [raw[s:e].decode() for s, e in zip(starts[own].tolist(), ends[own].tolist())])
            at = np.searchsorted(self._hashes, kinds)
        counts = self._counts[at][kind]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        source = np.arange(bounds[-1]) + np.repeat(self._starts[at][kind] - bounds[:-1], counts)
        return self._ids[source], bounds[first]

    def encode_text(self, text: str) -> np.ndarray:
        return self.encode(*tb.text_bytes(pa.array([text])))[0]


_encoders: dict[tuple, WordEncoder] = {}


def encoder(path: str, plain_specials: bool = False) -> WordEncoder:
    """One encoder for each Python worker, which keeps its pieces between tasks."""
    key = path, plain_specials
    if key not in _encoders:
        _encoders[key] = WordEncoder(path, plain_specials)
    return _encoders[key]

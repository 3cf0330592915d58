"""Token ids of whole texts, tokenising every distinct piece of a batch once.

A text is cut where no byte-level or word-level BPE tokenizer merges across:
in front of a space that a non-space follows, around a lone line break, and
between a letter and a full stop, comma, exclamation or question mark. The ids
of the pieces, put together, are the ids of the text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tradeflow.llm.arrays import ranges, starts_of, strings, text_bytes

# Distinct pieces whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000
# Bytes that may begin white space, in ASCII or beyond it.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Marks that end a word and are no part of one.
_MARK = np.zeros(256, bool)
_MARK[list(b",.!?")] = True
# A word of Latin-1 letters, with or without the space before it.
_PLAIN = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
# Plain words that are handed to the model as one text.
_TOGETHER = 100


def piece_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces begin, and the end of the last piece."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 2:
        accented = np.zeros(len(data), bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter = _LETTER[data] | accented
        solid = accented | (data > 32) & (data < 127)
        cut[:-2] |= (data[:-1] == 32) & ~_MAYBE_SPACE[data[1:]]
        cut[1:-1] |= _MARK[data[1:]] & letter[:-1]
        lone = np.flatnonzero(data[1:-1] == 10) + 1
        lone = lone[solid[lone - 1] & ~_MAYBE_SPACE[data[lone + 1]]]
        cut[lone] = cut[lone + 1] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """Encodes batches of texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_file(path)
        # How the tokenizer hands a plain word on to its model: lower case or not, with or without the space before it.
        normal = self.full.normalizer.normalize_str if self.full.normalizer else str
        self.lower = normal("A") == "a"
        self.spaced = self.full.pre_tokenizer.pre_tokenize_str(normal(" ab"))[0][0] != "ab"
        # The same model over plain words with a full stop after each, whose id tells where a word ends.
        self.words = Tokenizer(self.full.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Punctuation(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        (self.stop,) = self.words.encode(".", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded_words(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of plain words, and how many each word has."""
        edges = np.append(np.arange(0, len(pieces), _TOGETHER), len(pieces))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces), ".")
        texts = pc.utf8_lower(texts) if self.lower else texts
        texts = texts if self.spaced else pc.replace_substring(texts, " ", "")
        found = self.words.encode_batch_fast([f"{x}." for x in texts.to_pylist()], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)
        return ids[ids != self.stop], np.diff(np.flatnonzero(ids == self.stop), prepend=-1) - 1

    def _encoded_others(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of any kind, which take the tokenizer's full path."""
        found = [x.ids for x in self.full.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)] if len(pieces) else []
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _places(self, pieces: pa.StringArray) -> np.ndarray:
        """Where the ids of each piece stand among the remembered ones."""
        if len(self.known) > REMEMBERED:
            self._forget()
        found = pc.index_in(pieces, value_set=self.known)
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        plain = pc.match_substring_regex(pieces.take(pa.array(new)), _PLAIN).to_numpy(zero_copy_only=False)
        words, others = pieces.take(pa.array(new[plain])), pieces.take(pa.array(new[~plain]))
        places[np.concatenate([new[plain], new[~plain]])] = len(self.known) + np.arange(len(new))
        (word_ids, word_lengths), (other_ids, other_lengths) = self._encoded_words(words), self._encoded_others(others)
        self.known = pa.concat_arrays([self.known, words, others])
        self.ids = np.concatenate([self.ids, word_ids, other_ids])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate([word_lengths, other_lengths]))])
        return places

    def encode(self, texts: pa.StringArray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit), and where each text's ids start; ``end_id`` closes every text."""
        data, offsets = text_bytes(texts)
        edges = piece_edges(data, offsets)
        pieces = strings(data, edges).dictionary_encode()
        codes = self._places(pieces.dictionary)[pieces.indices.to_numpy(zero_copy_only=False)]
        lengths = self.first[codes + 1] - self.first[codes]
        ids = self.ids[ranges(self.first[codes], lengths)]
        first = starts_of(lengths)[np.searchsorted(edges, offsets)]
        if end_id is not None:
            ids = np.insert(ids, first[1:], np.uint32(end_id))
            first = first + np.arange(len(first))
        return ids, first


@lru_cache(maxsize=2)
def tokenizer(path: str) -> PieceTokenizer:
    """This worker's tokenizer for a file; loaded once per process."""
    return PieceTokenizer(path)

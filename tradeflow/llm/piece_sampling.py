"""Sampled SentencePiece segmentations that depend on the row's key alone, and their exact decoding.

Each word spans a lattice of vocabulary pieces. Forward filtering sums the
weights of all ways to reach each position; backward sampling then draws pieces
from the word's end, in proportion to these sums. Weights follow Zipf's law over
the pieces' ranks. Filtering is done once for each distinct word of a batch,
sampling for every word; the random numbers are hashes of the key, the word's
place in its text and the step, so a row is segmented alike on any cluster.
Characters without a piece are spelled in byte pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import mixed, ranges, starts_of, strings, text_bytes, text_column
from tradeflow.llm.staging import with_text_columns

# Sums are scaled anew after so many characters, so a word may have any length.
RESCALED = 16
# Stands in for spaces in pieces. In a text, the character itself is spelled in bytes.
SPACE = 0x2581
# Every character of a path counts as much, which keeps sums within floating-point range.
PER_CHARACTER = 1e3
UNKNOWN = 1e-6
_TABLE_BITS = 20
# Bits of a code point, and a value of as many bits that is none.
_POINT_BITS, NO_POINT = 21, (1 << 21) - 1
# In place of a piece's index: the node ends no piece; a character that no piece holds.
NONE, SPELLED = -1, -2
# Text whose lattices are held at once; each character of a distinct word takes some 150 bytes.
LATTICE_BYTES = 1 << 20


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PieceLattice:
    """The pieces of a SentencePiece model file, as a tree that is walked character by character.

    Nodes are numbered from 1, the root is 0. An edge is the node it leaves and
    its character in one number, found through a hash table and compared in full.
    """

    def __init__(self, path: str, sharpness: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in plain]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.longest = max(map(len, pieces))
        self.ids = np.array(plain, np.int32)
        order = np.argsort(-np.array([model.get_score(i) for i in plain]), kind="stable")
        # The last two are those of SPELLED and NONE, which count from the end.
        self.weights = np.array([0.0] * len(plain) + [UNKNOWN * PER_CHARACTER, 0])
        self.weights[order] = (1.0 / (np.arange(len(plain)) + 10)) ** sharpness * PER_CHARACTER ** np.array([len(pieces[i]) for i in order])
        points, sizes = _code_points("".join(pieces)).astype(np.int64), np.array([len(p) for p in pieces])
        first, node, edges = starts_of(sizes), np.zeros(len(pieces), np.int64), [np.array([-1])]
        for length in range(self.longest):
            longer = np.flatnonzero(sizes > length)
            leaving, place = np.unique(node[longer] << _POINT_BITS | points[first[longer] + length], return_inverse=True)
            node[longer] = sum(map(len, edges)) + place
            edges.append(leaving)
        self.edges = np.concatenate(edges)
        self.piece_of = np.full(len(self.edges), NONE, np.int32)
        self.piece_of[node] = np.arange(len(pieces))
        # Places in a sparse table; edges that find theirs taken go to the next table.
        self.tables, left = [], np.arange(1, len(self.edges))
        while len(left):
            table = np.zeros(1 << _TABLE_BITS, np.int32)
            slot = self._slot(self.edges[left], len(self.tables))
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]
        # Bytes of every id, for decoding.
        spelled = [b""] * size
        for i, piece in zip(plain, pieces):
            spelled[i] = piece.replace(chr(SPACE), " ").encode()
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_first = starts_of(np.array([len(x) for x in spelled]))

    @staticmethod
    def _slot(edges: np.ndarray, table: int) -> np.ndarray:
        return (mixed(edges.view(np.uint64) + np.uint64(table)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _follow(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The node that each character leads to, or 0."""
        edges = nodes << _POINT_BITS | points
        out, left = np.zeros(len(edges), np.int64), np.arange(len(edges))
        for number, table in enumerate(self.tables):
            found = table[self._slot(edges[left], number)]
            hit = self.edges[found] == edges[left]
            out[left[hit]] = found[hit]
            left = left[(found > 0) & ~hit]  # an edge is in a later table only if its place is taken here
        return out

    def _pieces_at(self, points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces that end with each character, the longest first, and their lengths; and where each character's start."""
        until = np.repeat(first[1:], np.diff(first))
        node, at = np.zeros(len(points), np.int64), np.arange(len(points))
        found, count = [], np.ones(len(points), np.int64)
        alone = np.full(len(points), SPELLED, np.int32)
        for length in range(self.longest):
            inside = at + length < until[at]
            at, node = at[inside], node[inside]
            node = self._follow(node, points[at + length])
            at, node = at[node > 0], node[node > 0]
            piece = self.piece_of[node]
            whole = piece != NONE
            if length == 0:
                alone[at[whole]] = piece[whole]
                found.append((np.arange(len(points)), alone))
            else:
                found.append((at[whole] + length, piece[whole]))
                count[found[-1][0]] += 1
        starts = starts_of(count)
        place = starts[:-1].copy()
        pieces, sizes = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.int8)
        for length in range(self.longest, 0, -1):
            end, piece = found.pop()
            pieces[place[end]], sizes[place[end]] = piece, length
            place[end] += 1
        return pieces, sizes, starts

    def sample(self, texts: pa.StringArray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's ids start; ``keys`` holds a 64-bit number for each text."""
        data, offsets = text_bytes(texts)
        some = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][some], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(some)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[:-2] |= (data[:-1] == 32) & (data[1:] != 32)
        edges = np.flatnonzero(cut)
        coded = strings(data, edges).dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        forms, form_edges = text_bytes(coded.dictionary)
        original = _code_points(forms.tobytes().decode())
        first = np.searchsorted(np.flatnonzero((forms & 0xC0) != 0x80), form_edges)
        points = np.where(original == SPACE, NO_POINT, np.where(original == 32, SPACE, original)).astype(np.int64)

        pieces, sizes, starts = self._pieces_at(points, first)
        # Sums over all ways from a word's start to each position; a word has one position more than characters.
        # ``running`` holds the sum up to each piece among those that end with the same character.
        length = np.diff(first)
        base = first[:-1] + np.arange(len(length))
        ways, running = np.zeros(len(points) + len(length)), self.weights[pieces]
        ways[base] = 1
        by_length = np.argsort(-length, kind="stable")
        falling = -length[by_length]
        for position in range(1, int(length.max()) + 1):
            words = by_length[: np.searchsorted(falling, -position, side="right")]
            here, character = base[words] + position, first[words] + position - 1
            piece, last = starts[character], starts[character + 1]
            while len(here):
                ways[here] += ways[here - sizes[piece]] * running[piece]
                running[piece] = ways[here]
                more = piece + 1 < last
                here, piece, last = here[more], piece[more] + 1, last[more]
            if position % RESCALED == 0:
                # By powers of two, which are exact, over all positions that a later piece can start from.
                recent = base[words][:, None] + np.arange(max(0, position - self.longest), position + 1)
                ways[recent] = np.ldexp(ways[recent], -np.frexp(ways[recent[:, -1:]])[1])

        # Draw pieces from the end of every word.
        doc = np.searchsorted(offsets, edges[:-1], side="right") - 1
        place = np.arange(len(code)) - np.searchsorted(edges, offsets)[doc]
        seed = mixed(keys.astype(np.int64).view(np.uint64)[doc] + np.uint64(0x9E3779B97F4A7C15) * (place + 1).astype(np.uint64))
        active, position, steps = np.arange(len(code)), length[code], []
        while len(active):
            word = code[active]
            character = first[word] + position - 1
            draw = (mixed(seed[active] + np.uint64(len(steps) + 1)) >> np.uint64(12)) * 2.0**-52 * running[starts[character + 1] - 1]
            piece = starts[character]
            beyond = np.flatnonzero(running[piece] <= draw)
            while len(beyond):
                piece[beyond] += 1
                beyond = beyond[running[piece[beyond]] <= draw[beyond]]
            steps.append((active, pieces[piece], character))
            position = position - sizes[piece]
            more = position > 0
            active, position = active[more], position[more]
        counts = np.zeros(len(code), np.int64)
        for active, _, _ in steps:
            counts[active] += 1
        ends = np.cumsum(counts)
        found, points_at = np.empty(ends[-1], np.int64), np.empty(ends[-1], np.int64)
        for number, (active, piece, at) in enumerate(steps):
            found[ends[active] - number - 1] = piece
            points_at[ends[active] - number - 1] = at
        piece_first = np.concatenate([[0], ends])[np.searchsorted(edges, offsets)]
        return self._spell(found, original[points_at], piece_first)

    def _spell(self, found: np.ndarray, point: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces; unknown characters become one id for each of their bytes."""
        unknown = np.flatnonzero(found < 0)
        if not len(unknown):
            return self.ids[found], first
        raw = point[unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        sizes = np.ones(len(found), np.int64)
        sizes[unknown] = 1 + (point[unknown] > 0x7F) + (point[unknown] > 0x7FF) + (point[unknown] > 0xFFFF)
        at = starts_of(sizes)
        out = np.repeat(self.ids[found], sizes)
        out[ranges(at[unknown], sizes[unknown])] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        return out, at[first]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.StringArray:
        """The texts again, by looking up the bytes of every id."""
        lengths = self.spelled_first[ids + 1] - self.spelled_first[ids]
        data = self.spelled[ranges(self.spelled_first[ids], lengths)]
        edges = starts_of(lengths)[first]
        # Every text that isn't empty was given one space in front.
        drop = edges[:-1][np.diff(edges) > 0]
        return strings(np.delete(data, drop), edges - np.searchsorted(drop, edges))


@lru_cache(maxsize=2)
def lattice(path: str, sharpness: float = 1.0) -> PieceLattice:
    """This worker's lattice for a model file; loaded once per process."""
    return PieceLattice(path, sharpness)


def encode(docs: DataFrame, model_path: str, seed: int = 0, sharpness: float = 1.0, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``pieces``, a segmentation of each text drawn by its key and ``seed``.

    The ids are those of the model, with the space that SentencePiece puts in
    front of a text. A higher ``sharpness`` favours fewer, more frequent pieces.
    Null and empty texts have no pieces; rows with the same key and text get
    the same pieces. A column named ``pieces`` is replaced.
    """
    marked = docs.withColumn("_seed", F.xxhash64(F.col(key), F.lit(seed)))
    keep = [c for c in (docs.columns if keep is None else keep) if c != "pieces"]

    def run(part: pa.RecordBatch):
        ids, first = lattice(model_path, sharpness).sample(text_column(part.column(text)), part.column("_seed").to_numpy())
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))]

    return with_text_columns(marked, text, "pieces array<int>", run, [*keep, "_seed"], LATTICE_BYTES).drop("_seed")


def decode(encoded: DataFrame, model_path: str, text: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the text that ``pieces`` spell, as column ``text``; null pieces give an empty text."""
    keep = [c for c in (encoded.columns if keep is None else keep) if c != text]
    source = encoded.select(*dict.fromkeys([*keep, "pieces"]))

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                lists = batch.column("pieces")
                lengths = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
                texts = lattice(model_path).decode(np.asarray(lists.flatten()).astype(np.int64), starts_of(lengths))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts], names=[*keep, text])

    return source.mapInArrow(run, source.select(*keep).schema.add(text, "string"))

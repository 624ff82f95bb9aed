"""Sampled segmentations of texts into SentencePiece pieces, and their lossless decoding.

All ways to part a word into pieces form a lattice. A forward pass sums the weights of the ways to
reach each of its places; a backward pass then draws one way in proportion to its weight. The draws
are hashes of the row's key and the place in the text, so a row always gets the same pieces.

No piece holds a space after another character, so each word with the spaces before it has a
lattice of its own, which is built once for all its occurrences in a portion of text. Where no piece
spans two characters, the ways before and after are independent of each other, so a lattice is worked
out in parts between such places, and long texts are cut there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import SliceHashes, mix, slice_hashes
from tidemark.sources.tables import load

#: The model writes a space as this character.
SPACE = 0x2581
#: Stands for that character itself where a text holds it: no piece has it, so it is kept as bytes.
LITERAL = 0x110000
#: Characters segmented at a time, and rows read at a time.
PORTION = 1 << 18
ROWS = 256
#: Weight of a character's bytes against the rarest piece, in log units.
BYTES_WEIGHT = -10.0


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


@dataclass(frozen=True)
class Pieces:
    """A model's pieces by the hash of their characters, and the bytes of every id."""

    keys: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_ids: np.ndarray
    surfaces: list[bytes]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the pieces, or -1."""
        place = np.full(len(hashes), -1, np.int32)
        at = self.heads[hashes >> np.uint64(44)]
        likely = np.flatnonzero(at >= 0)  # few hashes share their first 20 bits with a piece
        at, wanted = at[likely], hashes[likely]
        while len(likely):
            same = self.keys[at] == wanted
            place[likely[same]] = at[same]
            # Keys are in order, so another piece with these bits is the next one.
            more = ~same & (self.keys[at] < wanted) & (at + 1 < len(self.keys))
            likely, at, wanted = likely[more], at[more] + 1, wanted[more]
        return place

    def matches(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a text: the character that each ends at, its length and its place, by character and length.

        ``room`` tells how many characters up to each one a piece may take. A character that no piece
        consists of gets a match with place -1, for its bytes.
        """
        hashes, end = SliceHashes(_values(codes)), np.arange(len(codes))
        found = []
        for n in range(1, self.longest + 1):
            end = end[room[end] >= n]
            key = hashes.of(end + 1 - n, end + 1)
            place = self.find(key)
            hit = np.flatnonzero((place >= 0) | (n == 1))
            found.append((end[hit], np.full(len(hit), n), place[hit]))
            end = end[self.tails[key >> np.uint64(42)]]  # only what ends some piece can be the end of a longer match
        end, length, place = map(np.concatenate, zip(*found))
        order = np.argsort(end, kind="stable")
        return end[order], length[order], place[order]


@cache
def load_pieces(model_bytes: bytes) -> Pieces:
    """The pieces of a SentencePiece model with byte fallback.

    A piece's weight falls with its rank by score, as word frequencies do (Zipf's law), so models
    that only rank their pieces can be sampled from too.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_bytes)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    texts = [model.id_to_piece(i) for i in ids]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    hashes = slice_hashes(_values(codes), ends - [len(t) for t in texts], ends)
    rank = np.empty(len(ids))
    rank[np.argsort([-model.get_score(i) for i in ids], kind="stable")] = np.arange(len(ids))
    order = np.argsort(hashes)
    surfaces = [b""] * len(model)
    byte_ids = np.zeros(256, np.int32)
    for i, text in zip(ids, texts):
        surfaces[i] = text.replace(chr(SPACE), " ").encode()
    for i in filter(model.is_byte, range(len(model))):
        value = int(model.id_to_piece(i)[3:5], 16)
        surfaces[i], byte_ids[value] = bytes([value]), i
    heads, tails = np.full(1 << 20, -1, np.int32), np.zeros(1 << 22, bool)
    heads[hashes[order][::-1] >> np.uint64(44)] = np.arange(len(order))[::-1]  # the first piece with these bits
    sizes = np.array([len(t) for t in texts])
    last = np.repeat(ends, sizes)
    tails[slice_hashes(_values(codes), last - 1 - (np.arange(len(codes)) - np.repeat(ends - sizes, sizes)), last) >> np.uint64(42)] = True
    return Pieces(hashes[order], heads, tails, np.array(ids, np.int32)[order], -np.log(rank + 2)[order], max(map(len, texts)), byte_ids, surfaces)


def _open_places(end: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """For each character, whether no match spans it and the one before it."""
    # Each match keeps the places after its first character closed.
    closed = np.bincount(end - length + 2, minlength=size + 2)[: size + 1] - np.bincount(end + 1, minlength=size + 2)[: size + 1]
    return np.cumsum(closed)[:size] == 0


@dataclass(frozen=True)
class Lattice:
    """The last pieces of all ways to reach each character of some words, laid end to end.

    No piece spans the characters before and at each of ``starts``.
    ``reach`` rises from k to k + 1 over the pieces that end at character k, which start at ``first``,
    by their share of the weight of all ways to reach it.
    """

    starts: np.ndarray
    first: np.ndarray
    reach: np.ndarray
    length: np.ndarray
    place: np.ndarray

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The piece that ends at each character ``node``, drawn by a number from 0 up to 1."""
        piece, target, open_ = self.first[node], node + chance, np.arange(len(node))
        while len(open_ := open_[self.reach[piece[open_]] <= target[open_]]):
            piece[open_] += 1
        return piece


def _lattice(pieces: Pieces, codes: np.ndarray, first: np.ndarray, smoothing: float) -> Lattice:
    """The lattice of the words that start at the characters ``first`` of ``codes``."""
    size = len(codes)
    where = np.arange(size)
    end, length, place = pieces.matches(codes, where + 1 - np.repeat(first, np.diff(first, append=size)))
    bytes_weight = smoothing * (pieces.weights.min() + BYTES_WEIGHT)
    weight = np.where(place >= 0, smoothing * pieces.weights[place], bytes_weight)
    # Steps from the last place that no piece spans: all characters at the same step are worked out at once.
    starts = np.flatnonzero(_open_places(end, length, size))
    step = where - np.repeat(starts, np.diff(starts, append=size))
    steps = step[end].astype(np.uint16) if step.max() < 1 << 16 else step[end]  # short numbers are sorted faster
    order = np.argsort(steps, kind="stable")
    node, ways = end[order], weight[order]
    before = np.where(length[order] > step[node], size, node - length[order])  # the extra place weighs 1
    new = np.flatnonzero(np.diff(node, prepend=-1))
    bounds = np.searchsorted(step[node], np.arange(step.max() + 2))
    news = np.searchsorted(new, bounds)
    group = np.repeat(np.arange(len(new)), np.diff(new, append=len(node)))
    total, reached = np.zeros(size + 1), node[new]
    for a, b, i, j in zip(*(x.tolist() for x in (bounds[:-1], bounds[1:], news[:-1], news[1:]))):
        at = new[i:j] - a
        sums = ways[a:b] + total[before[a:b]]
        top = np.maximum.reduceat(sums, at)
        sums -= top[group[a:b] - i]
        total[reached[i:j]] = top + np.log(np.add.reduceat(np.exp(sums), at))
    share = np.empty(len(end))
    share[order] = np.exp(ways + total[before] - total[node])
    last = np.flatnonzero(np.diff(end, append=size))
    sums = np.cumsum(share)
    reach = end + np.minimum(sums - np.repeat(np.append(0, sums[last[:-1]]), np.diff(last, prepend=-1)), 1)
    reach[last] = where + 1
    return Lattice(starts, np.append(0, last[:-1] + 1), reach, length, place)


def _codes(text: str) -> np.ndarray:
    """The characters of a text as the model writes them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    space = codes == 32
    codes[codes == SPACE] = LITERAL
    codes[space] = SPACE
    return codes


def sample_pieces(texts: list[str], seeds: np.ndarray, pieces: Pieces, smoothing: float = 1.0) -> list[np.ndarray]:
    """One segmentation of each text, as ids. ``smoothing`` near 0 draws all ways alike.

    A text that begins a document has to begin with the space that the model puts before it.
    """
    sizes = np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    codes = _codes("".join(texts))
    if not len(codes):
        return [np.empty(0, np.int32)] * len(texts)
    # Words start at a space after another character, and around line breaks, which are in no piece.
    space, line = codes == SPACE, codes == 10
    cut = np.zeros(len(codes), bool)
    cut[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[bounds[:-1][sizes > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(codes))
    _, one, word = np.unique(slice_hashes(_values(codes), starts, ends), return_index=True, return_inverse=True)
    length = (ends - starts)[one]
    first = np.cumsum(length) - length
    own = np.repeat(starts[one] - first, length) + np.arange(length.sum())
    lattice = _lattice(pieces, codes[own], first, smoothing)

    # Backward: all parts of all words at once, piece by piece. Each place of a text has its own draw.
    part = np.searchsorted(lattice.starts, np.append(first, length.sum()))
    counts = np.diff(part)[word]
    which = np.repeat(part[word] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    to_text = np.repeat(starts - first[word], counts)
    start, node = lattice.starts[which] + to_text, np.append(lattice.starts[1:], length.sum())[which] - 1
    end = node + 1 + to_text
    document = np.repeat(np.arange(len(texts)), sizes)
    keys = mix(seeds.astype(np.uint64))
    chosen = np.full(len(codes), -2, np.int32)
    while len(end):
        text = document[end - 1]
        draw = mix(keys[text] ^ (end - bounds[text]).astype(np.uint64)) >> np.uint64(32)
        edge = lattice.draw(node, draw / 2.0**32)
        end, node = end - lattice.length[edge], node - lattice.length[edge]
        chosen[end] = lattice.place[edge]
        more = end > start
        end, node, start = end[more], node[more], start[more]

    taken = np.flatnonzero(chosen > -2)
    ids = np.where(chosen[taken] >= 0, pieces.ids[chosen[taken]], 0)
    raw = np.flatnonzero(chosen[taken] == -1)
    counts = np.ones(len(taken), np.int64)
    if len(raw):
        characters = [chr(SPACE if c == LITERAL else c).encode("utf-8", "surrogatepass") for c in codes[taken[raw]].tolist()]
        counts[raw] = [len(c) for c in characters]
        ids = np.repeat(ids, counts)
        ids[np.repeat(chosen[taken] == -1, counts)] = pieces.byte_ids[np.frombuffer(b"".join(characters), np.uint8)]
    edges = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(taken, bounds)]
    return [ids[a:b].astype(np.int32) for a, b in zip(edges, edges[1:])]


def decode_pieces(ids: list[int], pieces: Pieces) -> str:
    """The text that ``ids`` were drawn from: their bytes, without the space put before every text."""
    return b"".join(map(pieces.surfaces.__getitem__, ids))[1:].decode("utf-8", "replace")


def _portions(text: str, pieces: Pieces) -> Iterator[str]:
    """A long text cut where no piece can span, so that its parts can be segmented one by one."""
    start, reach = 0, pieces.longest
    while len(text) - start > PORTION:
        look = start + PORTION
        while look < len(text):
            # Pieces that span a place in the middle of this window lie in it whole.
            codes = _codes(text[look - reach : look + 8 * reach])
            end, length, _ = pieces.matches(codes, np.arange(1, len(codes) + 1))
            places = np.flatnonzero(_open_places(end, length, len(codes))[reach : 7 * reach])
            if len(places):
                break
            look += 6 * reach
        else:
            break
        yield text[start : look + places[0]]
        start = look + int(places[0])
    yield text[start:]


def _finish(waiting: list, keys: np.ndarray, found: list, pieces: Pieces, smoothing: float) -> None:
    """Segment the waiting parts (row, number in the row, text), and add their ids to those of their rows."""
    seeds = np.array([keys[i] + k for i, k, _ in waiting], np.int64)
    for (i, _, _), ids in zip(waiting, sample_pieces([t for _, _, t in waiting], seeds, pieces, smoothing)):
        found[i].append(ids)
    waiting.clear()


def encode_documents(docs: DataFrame, model_path: str, smoothing: float = 1.0, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every text: doc_id, pieces (ids), n_pieces, lossless.

    The draws depend on ``doc_id``, ``seed`` and the place in the text. ``lossless`` tells that the
    pieces decode to the text itself. Null and empty texts have no pieces. Repeated rows get the
    same pieces; rows without an id share the draws of id 0. Other columns are not read.
    """

    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary

    def segment(keys: np.ndarray, texts: list[str], pieces: Pieces) -> list[np.ndarray]:
        """The ids of each text, a portion of characters at a time."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        waiting: list[tuple[int, int, str]] = []
        size = 0
        for i, k, part in [(i, k, part) for i, text in enumerate(texts) for k, part in enumerate(_portions(f" {text}" if text else "", pieces))]:
            waiting.append((i, k, part))
            size += len(part)
            if size >= PORTION:
                _finish(waiting, keys, found, pieces, smoothing)
                size = 0
        _finish(waiting, keys, found, pieces, smoothing)
        return [np.concatenate(f) for f in found]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model.value)
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                ids = segment(rows.column("key").to_numpy(), texts, pieces)
                same = [decode_pieces(x.tolist(), pieces) == t for x, t in zip(ids, texts)]
                columns = [rows.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in ids], pa.int64()), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pieces", "n_pieces", "lossless"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(seed)).alias("key"))
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled pieces of every document, by piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return encode_documents(load(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

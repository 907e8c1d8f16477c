"""Sampled SentencePiece segmentations, without replacement.

Training on several segmentations of a text makes a model robust to how words
are cut. For each text this draws the k distinct segmentations that Gumbel
top-k sampling gives: every segmentation has its log-probability plus random
noise as its perturbed score, and the k highest win.

An A-star search finds them without listing any others. The search tree
branches at every piece of a text. A region of the tree is a beginning of the
text already cut, together with the pieces excluded next. Its best perturbed
score is drawn directly from the region's total probability, which the lattice
knows exactly, and never exceeds that of the region it came from. Taking the
best region, drawing one path in it and leaving the rest as new regions gives
the winners in order.

All random numbers are hashes of the row's key, the sample and the place in
the text, so results do not depend on partitions or retries.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seclake.llm.columns import read_table
from seclake.llm.worker_state import kept

SPACE = "▁"
SAMPLES = 2
#: Above 1 the likeliest segmentations win more often.
SHARPNESS = 1.0
#: Characters of text handled at once; a longer text is handled alone.
CHUNK = 1 << 20
NONE = np.float32(-np.inf)


def _uniform(seed: np.ndarray, *parts: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1), equal for equal arguments."""
    x = seed.astype(np.uint64) + np.uint64(0x2545F4914F6CDD1D)
    for part in parts:
        x = (x ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


class Pieces:
    """A SentencePiece vocabulary with a probability for every piece.

    BPE files order pieces by merge; the chance of the piece of rank r is taken
    as proportional to 1 / (r + 1), as word frequencies are (Zipf's law).
    """

    def __init__(self, path: str, sharpness: float = SHARPNESS) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranks = np.argsort(np.argsort([-model.get_score(i) for i in usable], kind="stable"))
        #: One more than there are pieces: -1, for no piece, is impossible.
        self.logp = np.full(size + 1, NONE, np.float32)
        self.logp[usable] = -sharpness * (np.log(ranks + 1) + np.log(np.log(len(usable)) + 0.58))
        self.byte_logp = np.float32(-sharpness * np.log(8.0 * len(usable)))
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.bytes = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.longest = max(len(model.id_to_piece(i)) for i in usable)
        prefixes: list[dict[int, int]] = [{} for _ in range(self.longest + 1)]
        for i in usable:
            codes, name = np.frombuffer(model.id_to_piece(i).encode("utf-32-le"), "<u4"), 0
            for n, code in enumerate(codes.tolist(), 1):
                name = (name * 0x100000001B3 + code + 1) & 0xFFFFFFFFFFFFFFFF
                prefixes[n].setdefault(name, -1)
            prefixes[len(codes)][name] = i
        #: For each length, sorted names of the beginnings of pieces and the piece that ends there, or -1.
        self.tables = [(np.array(sorted(p), np.uint64), np.array([p[name] for name in sorted(p)], np.int32)) for p in prefixes]

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space put before every text."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


class Lattice:
    """All ways to cut each of a list of distinct words into pieces.

    Row i belongs to the i-th character of all words put together and column
    n - 1 to the piece of n characters that starts there.
    """

    def __init__(self, pieces: Pieces, words: list[str]) -> None:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts, total = np.cumsum(sizes) - sizes, len(codes)
        left = np.repeat(self.starts + sizes, sizes) - np.arange(total)
        #: A space is the piece character, the piece character itself is spelled in bytes.
        self.codes = codes
        symbols = np.where(codes == 32, ord(SPACE), np.where(codes == ord(SPACE), 0, codes)).astype(np.uint64) + np.uint64(1)
        self.ids = np.full((total, pieces.longest), -1, np.int32)
        logp = np.full((total, pieces.longest), NONE, np.float32)
        at, names = np.arange(total), np.zeros(total, np.uint64)
        for n in range(1, pieces.longest + 1):
            fits = left[at] >= n
            at, names = at[fits], names[fits] * np.uint64(0x100000001B3) + symbols[at[fits] + n - 1]
            known, ends = pieces.tables[n]
            place = np.minimum(np.searchsorted(known, names), len(known) - 1)
            found = known[place] == names
            at, names = at[found], names[found]
            piece = ends[place[found]]
            self.ids[at, n - 1] = piece
            logp[at, n - 1] = pieces.logp[piece]
        spelled = self.ids[:, 0] < 0
        length = 1 + (codes[spelled] > 0x7F).astype(int) + (codes[spelled] > 0x7FF) + (codes[spelled] > 0xFFFF)
        logp[spelled, 0] = length * pieces.byte_logp
        mass = np.zeros(total + pieces.longest + 1)  # double precision: it adds up over long words
        columns = np.arange(1, pieces.longest + 1)
        order = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, int(left.max(initial=0)) + 2))
        #: Log-probability of all ways from a character to its word's end; at the end it is 0.
        for n, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            rows, width = order[a:b], min(n, pieces.longest)
            after = mass[rows[:, None] + columns[:width]]
            if width == n:
                after[:, -1] = 0  # the word's end
            ways = logp[rows, :width] + after
            top = ways.max(1)
            mass[rows] = top + np.log(np.exp(ways - top[:, None]).sum(1))
            logp[rows, :width] = ways - mass[rows, None]
        #: Chance of each piece given that a cut falls before it.
        self.chance = np.exp(logp)
        self.sums = np.cumsum(self.chance, 1)
        self.forced = np.count_nonzero(self.chance, 1) == 1
        self.left = left


def _draw(sums: np.ndarray, u: np.ndarray) -> np.ndarray:
    """For each row of cumulated chances, whatever their total, a drawn column + 1."""
    return np.minimum((sums <= (u.astype(np.float32) * sums[:, -1])[:, None]).sum(1), (sums < sums[:, -1:]).sum(1)) + 1


def _below(limit: np.ndarray, mass: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The best perturbed score of regions of log-probability `mass`, given that it is below `limit`."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isneginf(mass), -np.inf, mass - np.log(np.exp(mass - limit) - np.log(u)))


def sample_texts(pieces: Pieces, keys: np.ndarray, texts: list[str], samples: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each sample in turn: (text number, log-probability, inclusion score, ids, offsets of each text's ids)."""
    words = [re.findall(" *[^ ]+| +", " " + text) for text in texts]
    index = {word: i for i, word in enumerate(dict.fromkeys(word for some in words for word in some))}
    lattice = Lattice(pieces, list(index))
    number = np.fromiter((index[word] for some in words for word in some), np.int64)
    sizes = np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
    begin = np.r_[0, np.cumsum(sizes)]
    spread = np.fromiter(map(len, index), np.int64, len(index))[number]
    word_at = np.cumsum(spread) - spread
    row = np.repeat(lattice.starts[number] - word_at, spread) + np.arange(begin[-1])
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)

    def walk(cuts: np.ndarray, at: np.ndarray, sample: int) -> None:
        """Draw pieces from each place in `at` to the end of its word."""
        while len(at):
            rows = row[at]
            size = _draw(lattice.sums[rows], _uniform(keys[doc[at]], at - begin[doc[at]], sample))
            cuts[at] = size
            at = at[size < lattice.left[rows]] + size[size < lattice.left[rows]]

    def regions(path: int, cuts: np.ndarray, since: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the new regions along a path, with their scores and the path's log-probability up to each place."""
        at = np.flatnonzero(cuts)
        taken = lattice.chance[row[at], cuts[at] - 1].astype(float)
        others = np.where(lattice.forced[row[at]], 0, np.maximum(1 - taken, 1e-7))
        steps = np.cumsum(np.log(taken))
        first = np.searchsorted(at, begin[:-1])
        before = steps - np.log(taken) - np.r_[0, steps][first][doc[at]]
        whole[path] = np.r_[steps, 0][np.r_[first[1:], len(at)] - 1] - np.r_[0, steps][first]
        new = at > since[doc[at]]
        with np.errstate(divide="ignore"):
            mass = before[new] + np.log(others[new])
        return at[new], before[new], _below(limit[doc[at[new]]], mass, _uniform(keys[doc[at[new]]], at[new] - begin[doc[at[new]]], samples + path))

    whole: dict[int, np.ndarray] = {}
    cuts = [np.zeros(begin[-1], np.int8)]
    walk(cuts[0], word_at, 0)
    score = -np.log(-np.log(_uniform(keys, 1 << 40)))
    at, before, best = regions(0, cuts[0], np.full(len(texts), -1), score)
    path, used = np.zeros(len(at), np.int64), 1 << (cuts[0][at].astype(np.int64) - 1)
    alive = [np.ones(len(texts), bool)]
    for sample in range(1, samples + 1):
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, doc[at], best)
        if sample == samples:
            break
        chosen = np.flatnonzero((best == top[doc[at]]) & ~np.isneginf(best))
        chosen = chosen[np.unique(doc[at[chosen]], return_index=True)[1]]
        branch, owner = at[chosen], doc[at[chosen]]
        alive.append(np.isin(np.arange(len(texts)), owner))
        since = np.full(len(texts), begin[-1])
        since[owner] = branch
        new = np.zeros(begin[-1], np.int8)
        for text, end, old in zip(owner, branch, path[chosen]):  # the beginning is that of the path that the region came from
            new[begin[text]:end] = cuts[old][begin[text]:end]
        chance = np.where(used[chosen, None] >> np.arange(pieces.longest) & 1, 0, lattice.chance[row[branch]])
        size = _draw(np.cumsum(chance, 1), _uniform(keys[owner], branch - begin[owner], sample))
        new[branch] = size
        on = size < lattice.left[row[branch]]
        walk(new, np.r_[branch[on] + size[on], word_at[(word_at > since[doc[word_at]])]], sample)
        cuts.append(new)
        # The region keeps what is left of it; the new path adds the regions that branch off later.
        used[chosen] |= 1 << (size - 1)
        with np.errstate(divide="ignore"):
            rest = before[chosen] + np.log(np.where(used[chosen, None] >> np.arange(pieces.longest) & 1, 0, lattice.chance[row[branch]]).sum(1, dtype=float))
        best[chosen] = _below(top[owner], rest, _uniform(keys[owner], branch - begin[owner], 2 * samples + sample))
        more, ahead, scores = regions(sample, new, since, top)
        at, before, best = np.r_[at, more], np.r_[before, ahead], np.r_[best, scores]
        path, used = np.r_[path, np.full(len(more), sample)], np.r_[used, 1 << (new[more].astype(np.int64) - 1)]
    for sample, some in enumerate(cuts):
        place = np.flatnonzero(some)
        ids = lattice.ids[row[place], some[place] - 1]
        offsets = np.searchsorted(place, begin)
        if len(spelled := np.flatnonzero(ids < 0)):
            raw = [np.array(pieces.byte_ids[list(chr(c).encode())]) for c in lattice.codes[row[place[spelled]]]]
            extra = np.fromiter(map(len, raw), np.int64, len(raw))
            counts = np.ones(len(ids), np.int64)
            counts[spelled] = extra
            ends = np.r_[0, np.cumsum(counts)]
            ids = np.repeat(ids, counts)
            ids[np.repeat(counts > 1, counts) | (ids < 0)] = np.concatenate(raw)
            offsets = ends[offsets]
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(whole[sample] - top))
        yield np.flatnonzero(alive[sample]), whole[sample], inclusion, ids, offsets


def _sample(model: str, samples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept(f"pieces {model}", lambda: Pieces(model))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            ends, a = np.cumsum([len(text) + 1 for text in texts]), 0
            while a < len(texts):
                b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + CHUNK)))
                for sample, (which, logp, inclusion, ids, offsets) in enumerate(sample_texts(pieces, seeds[a:b], texts[a:b], samples)):
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                    exact = [pieces.decode(ids[offsets[i]:offsets[i + 1]].tolist()) == texts[a + i] for i in which]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(which + a)), pa.array(np.full(len(which), sample, np.int32)), lists.take(pa.array(which)),
                         pa.array(logp[which]), pa.array(inclusion[which]), pa.array(exact, pa.bool_())],
                        ["key", "sample", "ids", "log_probability", "inclusion", "decoded_equal"])
                a = b

    return run


def sample_segmentations(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to `samples` rows for every row of `docs`: key, sample, ids,
    log_probability, inclusion (the chance of being among the samples, given
    the best score that was not), decoded_equal (whether the ids give the text
    back).

    Rows with equal keys and texts get equal samples. A text with fewer ways
    to cut it has fewer rows; null and empty texts have one, a single space
    piece. `model` is the path of a SentencePiece file that executors can read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))
    kind = docs.schema[key].dataType.simpleString()
    sampled = rows.mapInArrow(_sample(model, samples), f"key {kind}, sample int, ids array<int>, log_probability double, inclusion double, decoded_equal boolean")
    return sampled.withColumnRenamed("key", key)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_segmentations(read_table(spark, data_dir, "documents"), default_model())

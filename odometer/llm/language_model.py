"""Score texts with a three-word language model learned from the corpus itself.

P(word | two words before) = (pairs + WEIGHT * triples + prior * P(word)) / (contexts of
one word + WEIGHT * contexts of two + prior), where P(word) is the add-one estimate of the
base score. The numerator needs only sequences that end with the word, the denominator
only ones that end with the word before it. So the logarithm splits into terms that are
all known where a word's occurrences meet, and one shuffle of the corpus serves both
counting and scoring. Each task there counts its sequences in an Elias-Fano trie.

A slice of the corpus sends each of its distinct sequences once, with its count, and gets
one value back for it, so copies and repeated passages do not pile up in a task. Neither do
frequent words: the ``FREQUENT`` most frequent ones, and the pairs among them, are counted
first, and their sequences are dealt out to as many places as their share of the corpus asks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.llm.elias_fano import Trie, changes
from odometer.llm.texts import byte_slices, words
from odometer.workspace import table_path

FREQUENT = 1024
#: Parts of the vocabulary that a task handles one after another.
FRAGMENTS_A_TASK = 4
PRIOR = 3_000.0
#: What a triple counts for next to a pair. Like PRIOR, chosen on a slice of the training texts that the model had not seen.
WEIGHT = 1_000.0
#: Bytes of text whose sequences are sent together.
SLICE = 12 << 20
#: Hashes that stand for the place before a text and the end behind it.
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
COUNTED = "fragment int, words binary, counts binary"
#: A slice's distinct triples in a fragment, as a trie: words, pairs of each, words before, triples of each, words before those, training counts.
DEALT = "fragment int, slice long, words binary, pairs binary, before binary, triples binary, earlier binary, seen binary"
#: Fragment -1: the slice's rows, the text of each token, and the occurrences of each triple and word. Others: codes of values, their scale, word counts, and how many.
ANSWERS = "slice long, fragment int, a binary, b binary, c binary, d binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
DEALT_NAMES, ANSWER_NAMES = ([x.split()[0] for x in schema.split(", ")] for schema in (DEALT, ANSWERS))
ROW = np.dtype([("doc_id", "<i8"), ("null", "?"), ("held_out", "?"), ("n", "<i8")])


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token's hash, 32-bit hashes of the one before it and the one before that, and its text; each text ends with END."""
    found = words(column)
    ends = found.bounds[1:]
    token = np.insert(found.hashes, ends, END)
    text = np.repeat(np.arange(len(ends)), np.diff(found.bounds) + 1)
    firsts = found.bounds[:-1] + np.arange(len(ends))
    before = np.concatenate(([START], token[:-1]))
    before[firsts] = START
    earlier = np.concatenate(([START], before[:-1]))
    earlier[firsts] = START
    return token, short(before), short(earlier), text


def short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype("<u4")


def narrow(values: np.ndarray) -> bytes:
    """Unsigned values in as few bytes each as the largest needs; all lowest bytes first, as the others are mostly 0 and compress well."""
    values = values.astype(np.min_scalar_type(int(values.max())))
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def widened(blob: bytes, n: int) -> np.ndarray:
    """The ``n`` values of ``narrow``."""
    size = len(blob) // n
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(size, n).T).view(f"<u{size}").ravel().astype(np.int64)


def packed(numbers: np.ndarray, limit: int) -> bytes:
    """Numbers below ``limit`` side by side, in as many bits each as the limit asks."""
    bits = (limit - 1).bit_length()
    return np.packbits(np.unpackbits(numbers.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - bits :].ravel()).tobytes()


def unpacked(blob: bytes, n: int, limit: int) -> np.ndarray:
    """The ``n`` numbers of ``packed``."""
    bits, out = (limit - 1).bit_length(), np.zeros((n, 32), np.uint8)
    out[:, 32 - bits :] = np.unpackbits(np.frombuffer(blob, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(out, axis=1).view(">u4").ravel().astype(np.int64)


@dataclass
class Frequent:
    """The most frequent words in ascending order of their hash, their counts, the counts of pairs [before, word], and totals."""

    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    tokens: int
    kinds: int
    texts: int

    def position(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, of 64 or 32 bits, in ``words``; -1 where it is absent."""
        own = self.words if hashes.dtype == np.uint64 else short(self.words)
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        return np.where(own[at] == hashes, at, -1)

    def places(self, token: np.ndarray, before: np.ndarray, earlier: np.ndarray, fragments: int) -> np.ndarray:
        """The fragment of each triple: that of its word, and for frequent words and pairs one of several next to it."""
        a, b = self.position(before), self.position(token)
        word = np.where(b >= 0, self.counts[b], 0)
        pair = np.where((a >= 0) & (b >= 0), self.pairs[a, b], 0)
        spread = lambda count, by: by % (1 + count * fragments // max(self.tokens, 1))
        return ((token >> np.uint64(40)).astype(np.int64) + spread(word, before) + spread(pair, earlier)) % fragments

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.kinds + 1)


def deal(hashes: np.ndarray, fragments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of rows by their hash's fragment and then by hash, the fragments that occur, and their bounds."""
    fragment = (hashes >> np.uint64(40)) % np.uint64(fragments)
    order = np.lexsort((hashes, fragment))
    found, starts = np.unique(fragment[order], return_index=True)
    return order, found.astype(int), np.append(starts, len(order))


def count_words(texts: DataFrame, fragments: int) -> Frequent:
    """Count the training texts: totals, the most frequent words, and the pairs among these."""
    spark = texts.sparkSession
    learned = texts.where(~F.col("held_out")).select("text")

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(tokens(part.column("text"))[0], return_counts=True) for part in byte_slices(batch)]
            if not parts:
                continue
            own, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in parts]))
            order, found, cuts = deal(own, fragments)
            own, counts = own[order].astype("<u8"), counts[order].astype("<u4")
            blobs = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (own, counts)]
            yield pa.record_batch([pa.array(found, pa.int32()), *(pa.array(x, pa.binary()) for x in blobs)], ["fragment", "words", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(w, "<u8"), np.frombuffer(c, "<u4")) for batch in batches for w, c in zip(*(x.to_pylist() for x in batch.columns[1:]))]
        if held:
            every, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in held])).astype(np.int64)
            top = np.lexsort((every, -counts))[:FREQUENT]
            rest = np.zeros(len(top), np.int64)
            sums = [rest.copy(), rest.copy()]
            sums[0][0], sums[1][0] = counts.sum(), len(every)
            yield pa.record_batch([pa.array(every[top].view(np.int64)), pa.array(counts[top]), pa.array(sums[0]), pa.array(sums[1])], ["word", "n", "tokens", "kinds"])

    counted = learned.mapInArrow(local, COUNTED).repartition(fragments, "fragment").mapInArrow(total, "word long, n long, tokens long, kinds long").persist()
    sums = counted.agg(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")).first()
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    counted.unpersist()
    counts = {int(START): 0, int(END): 0} | {r.word & 0xFFFFFFFFFFFFFFFF: r.n for r in top}
    counts[int(START)] = counts[int(END)]
    hashes = np.array(sorted(counts), np.uint64)
    known = Frequent(hashes, np.array([counts[int(w)] for w in hashes]), np.zeros((len(hashes), len(hashes)), np.int64), sums.tokens or 0, sums.kinds or 0, counts[int(END)])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(known.words)
        seen = np.zeros(n * n, np.int64)
        for batch in batches:
            for part in byte_slices(batch):
                token, before, _, _ = tokens(part.column("text"))
                a, b = known.position(before), known.position(token)
                seen += np.bincount((a * n + b)[(a >= 0) & (b >= 0)], minlength=n * n)
        found = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(found), pa.array(seen[found])], ["pair", "n"])

    for part in learned.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_batches():  # FREQUENT ** 2 rows at most
        known.pairs.ravel()[part.column("pair").to_numpy()] = part.column("n").to_numpy()
    return known


def requests(part: pa.RecordBatch, top: Frequent, number: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """A slice's own row, then its distinct triples by fragment."""
    token, before, earlier, text = tokens(part.column("text"))
    place = top.places(token, before, earlier, fragments)
    order = np.lexsort((before.astype(np.uint64) << np.uint64(32) | earlier, token, place))
    token, before, earlier, text, place = (x[order] for x in (token, before, earlier, text, place))
    new_place = changes(place)
    new_word = new_place | changes(token)
    new_pair = new_word | changes(before)
    word, pair, triple = (np.flatnonzero(x) for x in (new_word, new_pair, new_pair | changes(earlier)))

    rows, ids = np.zeros(part.num_rows, ROW), part.column("doc_id")
    rows["doc_id"], rows["null"], rows["held_out"], rows["n"] = ids.fill_null(0), ids.is_null(), part.column("held_out"), np.bincount(text, minlength=part.num_rows)
    own = [rows.tobytes(), packed(text, len(rows)), *(narrow(np.diff(np.append(x, len(token)))) for x in (triple, word))]
    yield pa.record_batch([pa.array([number % fragments], pa.int32()), pa.array([number]), *(pa.array([x], pa.binary()) for x in (None, *own, None))], DEALT_NAMES)

    seen = np.add.reduceat(~rows["held_out"][text], triple, dtype=np.int64)
    pairs, triples = (np.diff(np.append(np.searchsorted(below, above), len(below))) for above, below in ((word, pair), (pair, triple)))
    starts = np.flatnonzero(new_place)
    token, before, earlier = token[word], before[pair], earlier[triple]
    columns: list[list[bytes]] = [[] for _ in range(6)]
    edges = [np.append(np.searchsorted(x, starts), len(x)).tolist() for x in (word, pair, triple)]
    for w, w2, p, p2, t, t2 in zip(*(x for e in edges for x in (e, e[1:]))):
        for out, blob in zip(columns, (token[w:w2].tobytes(), narrow(pairs[w:w2]), before[p:p2].tobytes(), narrow(triples[p:p2]), earlier[t:t2].tobytes(), narrow(seen[t:t2]))):
            out.append(blob)
    yield pa.record_batch([pa.array(place[starts], pa.int32()), pa.array(np.full(len(starts), number)), *(pa.array(c, pa.binary()) for c in columns)], DEALT_NAMES)


def answers(fragment: int, rows: list[tuple], top: Frequent, prior: float) -> pa.RecordBatch:
    """Count a fragment's sequences in a trie, and give each slice the values of its triples and the counts of its words.

    Values are rounded to 65,536 evenly spaced steps.
    """
    parts = []
    for _, token, pairs, before, triples, earlier, seen in rows:
        token, before, earlier = np.frombuffer(token, "<u8"), np.frombuffer(before, "<u4"), np.frombuffer(earlier, "<u4")
        parts.append((token, widened(pairs, len(token)), before, widened(triples, len(before)), earlier, widened(seen, len(earlier))))
    sizes = [(len(x[0]), len(x[4])) for x in parts]
    token, pairs, before, triples, earlier, seen = map(np.concatenate, zip(*parts))
    del parts
    word = np.repeat(np.arange(len(token)), pairs)  # of each pair
    pair = np.repeat(np.arange(len(before)), triples)  # of each triple
    train = np.flatnonzero(seen)
    train = train[np.lexsort((before[pair[train]].astype(np.uint64) << np.uint64(32) | earlier[train], token[word[pair[train]]]))]
    trie = Trie(token[word[pair[train]]], before[pair[train]], earlier[train], seen[train])

    at_word = trie.words.find(token)
    at_pair = trie.pairs.find(at_word[word], before)
    n_triple = trie.count(2, trie.triples.find(at_pair[pair], earlier))
    a, b = top.position(before), top.position(token)
    n_word = np.where(b >= 0, top.counts[b], trie.count(0, at_word))
    n_pair = np.where((a >= 0) & (b[word] >= 0), top.pairs[a, b[word]], trie.count(1, at_pair))
    value = np.log10(n_pair[pair] + WEIGHT * n_triple + prior * top.chance(n_word)[word[pair]])
    as_context = np.log10(n_word[word] + WEIGHT * n_pair + prior)  # of the token that follows
    value -= np.where(token[word] == END, 0.0, as_context)[pair]
    least, step = value.min(), (value.max() - value.min()) / 65535
    codes, scale = np.rint((value - least) / (step or 1)).astype("<u2"), np.array([least, step]).tobytes()
    columns: list[list[bytes]] = [[], []]
    w = t = 0
    for n_words, n_triples in sizes:
        columns[0].append(codes[t : t + n_triples].tobytes())
        columns[1].append(narrow(n_word[w : w + n_words]))
        w, t = w + n_words, t + n_triples
    n = len(rows)
    return pa.record_batch([pa.array([r[0] for r in rows]), pa.array([fragment] * n, pa.int32()), pa.array(columns[0], pa.binary()), pa.array([scale] * n, pa.binary()), pa.array(columns[1], pa.binary()), pa.array([x.to_bytes(8, "little") for x, _ in sizes], pa.binary())], ANSWER_NAMES)


def add_up(own: list[bytes], found: list[tuple[bytes, ...]], start: float) -> pa.RecordBatch:
    """Scores of a slice's texts from its own row and its answers in order of their fragment; ``start`` is each text's first term."""
    rows = np.frombuffer(own[0], ROW)
    values, counts = [], []
    for codes, scale, words_, n in found:
        least, step = np.frombuffer(scale)
        values.append(least + step * np.frombuffer(codes, "<u2"))
        counts.append(widened(words_, int.from_bytes(n, "little")))
    value, count = np.concatenate(values), np.concatenate(counts)
    text = unpacked(own[1], int(rows["n"].sum()), len(rows))
    by_text = lambda x, runs: np.bincount(text, np.repeat(x, widened(runs, len(x))), len(rows))
    score, base, known = by_text(value, own[2]) + start, by_text(np.log10(count + 1.0), own[3]), by_text(count > 0, own[3])
    ids = pa.array(rows["doc_id"], mask=rows["null"])
    return pa.record_batch([ids, *(pa.array(x) for x in (rows["held_out"], rows["n"], known.astype(np.int64), base, score))], ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])


def score_texts(df: DataFrame, held_out: Column, prior: float = PRIOR, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of those where ``held_out`` does not hold (null counts as not).

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that the
    training texts have), train_tokens, base_score (add-one word model) and score (the
    three-word model), both log10 probabilities of the whole text. A null text is empty: its
    end alone. Repeated rows count and are scored each; other columns are ignored. The rows
    must come in the same order each time they are read, as tables from files do: write
    the result of a shuffle first. Without training texts every token is
    unknown and both scores are 0.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = tasks * FRAGMENTS_A_TASK
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    known = count_words(texts, tasks)
    shared = df.sparkSession.sparkContext.broadcast(known)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in byte_slices(batch, limit=SLICE):
                number += 1
                yield from requests(part, shared.value, number, fragments)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their fragment, and one fragment is held at a time."""
        current, held = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                fragment, number, *blobs = (c[row].as_py() for c in batch.columns)
                if blobs[0] is None:
                    yield pa.record_batch([pa.array([number]), pa.array([-1], pa.int32()), *(pa.array([x], pa.binary()) for x in blobs[1:5])], ANSWER_NAMES)
                    continue
                if fragment != current and held:
                    yield answers(current, held, shared.value, prior)
                    held = []
                current = fragment
                held.append((number, *blobs))
        if held:
            yield answers(current, held, shared.value, prior)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their slice, its own row first."""
        start = -float(np.log10((1 + WEIGHT) * shared.value.texts + prior))
        own, found = None, []
        for batch in batches:
            for _, fragment, *blobs in zip(*(c.to_pylist() for c in batch.columns)):
                if fragment >= 0:
                    found.append(blobs)
                    continue
                if own is not None:
                    yield add_up(own, found, start)
                own, found = blobs, []
        if own is not None:
            yield add_up(own, found, start)

    dealt = texts.mapInArrow(read, DEALT).repartition(tasks, "fragment").sortWithinPartitions("fragment", "slice").mapInArrow(score, ANSWERS)
    scored = dealt.repartition(tasks, "slice").sortWithinPartitions("slice", "fragment").mapInArrow(join, SCORES)
    some = known.tokens > 0
    total = float(np.log10(known.tokens + known.kinds + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * total).alias("base_score"), (F.col("score") if some else F.lit(0.0)).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a seventh of the ids is held out of the model, to measure it on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(table_path(folder, "documents")), held_out)

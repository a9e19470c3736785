"""Remove passages that already stand earlier in a corpus, with prefix-partitioned suffix trees.

A suffix is a text from some word on. Suffixes that agree in their first ``least`` words
hang under one deep node of the corpus's suffix tree; all but the earliest of them repeat
a passage, and neighbouring ones add up to the maximal repeat. The tree is never built
whole:

1. Suffixes are dealt into groups by a prefix. It is read from an anchor, the run of
   ``RUN`` words with the smallest hash among the suffix's first ``least`` words, so that
   neighbouring suffixes share it and travel as one segment of text. Where one anchor is
   crowded, the prefix is longer: all ``least`` words.
2. An anchor found once has no repeat. Only texts with anchors found again send segments.
3. Each group fits into a task's memory. There its suffixes are sorted word by word, which
   is its subtree read from left to right, and the deep nodes give the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.llm.exchange import dealt, packed, shared_hashes, unpacked
from odometer.llm.texts import Words, byte_slices, mixed, utf8, word_spans, words
from odometer.workspace import run_folder, table_path

#: Words of an anchor.
RUN = 6
#: Anchors' places in a group, on average (a place is the anchor of about eight suffixes).
GROUP_PLACES = 250_000
#: An anchor is crowded only if some slice of texts holds it this often.
CROWDED = 32
#: Words named together by one 64-bit number when suffixes are compared.
NAMED = 4
SEGMENTS = "group int, ids binary, keys binary, starts binary, sizes binary, words binary"


@dataclass
class Segments:
    """Neighbouring suffixes with one anchor: their text, first word in it and in the slice, number, and anchor."""

    text: np.ndarray
    start: np.ndarray
    at: np.ndarray
    size: np.ndarray
    anchor: np.ndarray

    def pick(self, chosen: np.ndarray) -> Segments:
        return Segments(*(getattr(self, x)[chosen] for x in self.__dataclass_fields__))

    def singles(self) -> Segments:
        """A segment for each suffix."""
        step = np.arange(self.size.sum()) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        each = self.pick(np.repeat(np.arange(len(self.size)), self.size))
        return Segments(each.text, each.start + step, each.at + step, np.ones_like(step), each.anchor)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring words."""
    total = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for j in range(width):
        total += hashes[j : j + len(total)] * mixed(np.array([j + 1], np.uint64))
    return mixed(total)


def sliding(pick: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest or largest of every ``reach`` neighbours."""
    wide = 1
    while wide < reach:
        step = min(wide, reach - wide)
        values, wide = pick(values[: max(len(values) - step, 0)], values[step:]), wide + step
    return values


def anchors_of(found: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every run of words, the anchor of every suffix, and which suffixes have ``least`` words or more."""
    run = runs(found.hashes, min(RUN, least))
    low = sliding(np.minimum, run, max(least - RUN, 0) + 1)
    long = np.repeat(found.bounds[1:], np.diff(found.bounds)) - np.arange(len(found.hashes)) >= least
    return run, low, long[: len(low)]


def anchor_places(found: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place that is the anchor of some suffix: the anchor and its text."""
    if len(found.hashes) < least:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run, low, long = anchors_of(found, least)
    reach = max(least - RUN, 0)
    at = np.flatnonzero(sliding(np.maximum, np.pad(np.where(long, low, np.uint64(0)), reach), reach + 1) == run)
    return run[at], np.searchsorted(found.bounds, at, side="right") - 1


def segments(found: Words, least: int) -> Segments:
    """The segments of all suffixes with ``least`` words or more."""
    _, low, long = anchors_of(found, least)
    new = long.copy()
    new[1:] &= ~long[:-1] | (low[1:] != low[:-1])
    new[found.bounds[:-1][np.diff(found.bounds) >= least]] = True
    at = np.flatnonzero(new)
    number = np.append(np.cumsum(long)[at] - 1, np.count_nonzero(long))
    text = np.searchsorted(found.bounds, at, side="right") - 1
    return Segments(text, at - found.bounds[text], at, np.diff(number), low[at])


def crowded_anchors(texts: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """Anchors that would crowd a task, in ascending order, and the number of all anchors' places.

    An anchor that fills a share of the corpus fills it in some slice of texts, so slices
    only report such anchors. At most eight per shuffle partition are kept. Results do not
    depend on them.
    """
    most = 8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                anchor, _ = anchor_places(words(part.column("text"), fold=False), least)
                found, n = np.unique(anchor, return_counts=True)
                often = n >= max(CROWDED, len(anchor) / most)
                yield pa.record_batch([pa.array([None, *found[often].view(np.int64).tolist()], pa.int64()), pa.array([len(anchor), *n[often].tolist()], pa.int64())], ["anchor", "n"])

    counted = texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "anchor").limit(most + 1).collect()
    anchors = [r.anchor for r in counted if r.anchor is not None]
    return np.sort(np.array(anchors, np.int64).view(np.uint64)), next((r.n for r in counted if r.anchor is None), 0)


def repeated_anchors(texts: DataFrame, least: int, crowded: np.ndarray, groups: int) -> DataFrame:
    """For each text (``key``) its anchors that are found again anywhere; crowded ones, known to be, are left out."""

    def read(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        anchor, text = anchor_places(words(part.column("text"), fold=False), least)
        asked = ~np.isin(anchor, crowded)
        return anchor[asked], part.column("key").to_numpy()[text[asked]]

    shared = shared_hashes(texts.select("key", "text"), read, groups, once_per_key=False)
    return shared.groupBy("key").agg(F.collect_list("hash").alias("anchors"))


def known(own: Segments, anchors: pa.Array) -> np.ndarray:
    """Which segments have an anchor that their text's list holds."""
    rows = np.repeat(np.arange(len(anchors)), anchors.value_lengths().fill_null(0).to_numpy())
    mark = lambda anchor, row: mixed(anchor ^ mixed(row.astype(np.uint64)))
    return np.isin(mark(own.anchor, own.text), mark(anchors.flatten().to_numpy().view(np.uint64), rows))


def sent_segments(part: pa.RecordBatch, least: int, crowded: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """The segments of some texts that may hold repeats, a row per group.

    Suffixes with a crowded anchor go alone, by all their words, and of equal ones only
    the earliest; the others are repeats already and are sent without words.
    """
    found = words(part.column("text"), fold=False)
    own = segments(found, least)
    full = np.isin(own.anchor, crowded)
    alone, own = own.pick(full).singles(), own.pick(known(own, part.column("anchors")) & ~full)
    ids, keys = part.column("id").to_numpy(), part.column("key").to_numpy()
    prefix = runs(found.hashes, least)[alone.at] if len(alone.at) else np.zeros(0, np.uint64)
    order = np.lexsort((alone.start, keys[alone.text], ids[alone.text], prefix))
    alone, prefix = alone.pick(order), prefix[order]
    later = np.append(False, prefix[1:] == prefix[:-1])[: len(prefix)]
    first = np.maximum.accumulate(np.where(later, 0, np.arange(len(later))))
    later &= (keys[alone.text] != keys[alone.text[first]]) | (alone.start != alone.start[first])
    numbers = found.hashes >> np.uint64(32)
    for sent, place, with_words in ((own, own.anchor, True), (alone.pick(~later), prefix[~later], True), (alone.pick(later), None, False)):
        if not with_words:
            sent = joined(sent)
            place = keys[sent.text].view(np.uint64)
        order, group, cuts = dealt(place, groups)
        sent = sent.pick(order)
        columns = [group, packed(ids[sent.text], cuts), packed(keys[sent.text], cuts), packed(sent.start.astype(np.int32), cuts), packed(sent.size.astype(np.int32), cuts)]
        if with_words:
            lengths = sent.size + least - 1
            ends = np.cumsum(lengths)
            at = np.arange(lengths.sum()) + np.repeat(sent.at - ends + lengths, lengths)
            columns.append(packed(numbers[at].astype(np.uint32), np.append(0, ends)[cuts]))
        else:
            columns.append(pa.nulls(len(group), pa.binary()))
        yield pa.record_batch(columns, ["group", "ids", "keys", "starts", "sizes", "words"])


def joined(single: Segments) -> Segments:
    """Single suffixes as segments of neighbours."""
    single = single.pick(np.argsort(single.at))
    new = np.flatnonzero(np.append(True, (np.diff(single.at) != 1) | (np.diff(single.text) != 0))[: len(single.at)])
    out = single.pick(new)
    out.size = np.diff(np.append(new, len(single.at)))
    return out


def deep_nodes(numbers: np.ndarray, suffixes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The subtree of the suffixes that begin at the given words: its leaves from left to right, and each one's deep node.

    Leaves of one node agree in ``least`` words and keep their order.
    """
    names = []
    for at in range(0, least, NAMED):
        name = runs(numbers, min(NAMED, least - at))
        names.append(name[suffixes + at])
    order = np.lexsort(names[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for name in names:
        new[1:] |= name[order][1:] != name[order][:-1]
    return order, np.cumsum(new) - 1


def repeats_of_group(table: pa.Table, least: int) -> pa.Table:
    """The repeated suffixes of one group, as runs of neighbours: key, start and n."""
    bare = pa.compute.is_null(table.column("words"))
    told, table = table.filter(bare), table.filter(pa.compute.invert(bare))
    read = lambda t, name, kind: unpacked(t.column(name), kind)
    ids, keys, starts, sizes = (read(table, x, k) for x, k in (("ids", np.int64), ("keys", np.int64), ("starts", np.int32), ("sizes", np.int32)))
    numbers = read(table, "words", np.uint32).astype(np.uint64)
    lengths = sizes + least - 1
    at = np.cumsum(lengths) - lengths
    order = np.lexsort((starts, keys, ids))  # from the corpus's start to its end
    own = Segments(order, starts[order], at[order], sizes[order].astype(np.int64), order).singles()
    leaves, node = deep_nodes(numbers, own.at, least)
    first = leaves[np.searchsorted(node, node)] if len(node) else leaves
    key = keys[own.text]
    later = (key[leaves] != key[first]) | (own.start[leaves] != own.start[first])
    again = joined(own.pick(np.sort(leaves[later])))
    columns = {"key": (keys[again.text], read(told, "keys", np.int64)), "start": (again.start.astype(np.int32), read(told, "starts", np.int32)), "n": (again.size.astype(np.int32), read(told, "sizes", np.int32))}
    return pa.table({name: np.concatenate(x) for name, x in columns.items()})


def without_words(part: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """The texts without the words that their ``repeats`` cover, with one space between words."""
    data, offsets = utf8(part.column("text"))
    starts, ends, bounds = word_spans(data, offsets)
    repeats = part.column("repeats")
    text = np.repeat(np.arange(part.num_rows), repeats.value_lengths().fill_null(0).to_numpy())
    start, n = (x.to_numpy().astype(np.int64) for x in repeats.flatten().flatten())
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, bounds[text] + start, 1)
    np.add.at(change, bounds[text] + start + n + least - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    total = np.concatenate(([0], np.cumsum(gone)))[bounds]

    kept = np.flatnonzero(~gone)
    owner = np.searchsorted(bounds, kept, side="right") - 1
    spaced = np.append(owner[1:] == owner[:-1], False)[: len(kept)]  # a space follows, but for the text's last word
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts[kept]] += 1
    mark[ends[kept] + spaced] -= 1
    taken = np.cumsum(mark[:-1], dtype=np.int8) > 0
    out = data.copy()
    out[ends[kept[spaced]]] = 32
    limits = np.concatenate(([0], np.cumsum(taken)))[offsets]
    texts = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(limits), pa.py_buffer(out[taken])])
    return pa.record_batch([part.column("doc_id"), texts.cast(pa.string()), pa.array(np.diff(bounds)), pa.array(np.diff(total))], ["doc_id", "text", "n_words", "n_removed"])


def without_repeats(df: DataFrame, least: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words of passages of ``least`` words or more that also start earlier.

    A word goes if some ``least`` neighbouring words of its text that include it also
    start earlier in the same text or in one of smaller id. Words are runs of characters
    other than space, tab, line feed, vertical tab, form feed and carriage return and are
    compared as written. Returns doc_id, text (the words kept, one space between them),
    n_words and n_removed.

    Null texts have no words. A null id counts as the largest. Texts that share an id are
    ordered by a hash; rows equal in id and text are one document and each gets its
    result. Other columns are ignored. Words are compared by 32-bit numbers, a passage's
    words all at once.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    crowded, total = crowded_anchors(texts, least)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GROUP_PLACES))
    shared = spark.sparkContext.broadcast(crowded)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                yield from sent_segments(part, least, shared.value, groups)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                yield without_words(part, least)

    anchors = repeated_anchors(texts, least, crowded, groups)
    # Both joins read the same shuffled texts, so these travel once.
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id")
    sent = texts.join(anchors.hint("shuffle_hash"), "key", "left").select(order, "key", "text", "anchors").mapInArrow(send, SEGMENTS)
    repeats = sent.groupBy("group").applyInArrow(lambda table: repeats_of_group(table, least), "key long, start int, n int")
    repeats = repeats.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    return texts.join(repeats.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "repeats").mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 20 words or more from all documents; returns counts and a digest of each kept text."""
    kept = without_repeats(spark.read.parquet(table_path(folder, "documents")), least=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

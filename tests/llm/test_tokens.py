"""Token counts, token files and packing against the tokenizer libraries, on made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from odometer.llm.encoding import Encoder
from odometer.llm.packing import pack_documents
from odometer.llm.patterns import fill
from odometer.llm.simple8b import pack, unpack
from odometer.llm.token_counts import token_counts
from odometer.llm.token_files import read_token_files, write_token_files
from tests.llm.brute import DOCUMENTS, documents

FILES = os.environ["TOKENIZER_DIR"]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 3000])
@pytest.mark.parametrize("most", [1, 2, 50_000, 2**40, 2**63])
def test_simple8b_round_trip(n, most):
    values = (np.random.default_rng(n).random(n) ** 3 * most).astype(np.uint64)
    assert (unpack(pack(values)) == values).all()


def odd_texts() -> list[str]:
    """Made-up texts of odd characters, and every Latin letter of two bytes before every mark."""
    draw = random.Random(3)
    kinds = [*"abzAZ019 ,.;:!?\n\n  '\"-²½<|>\t\r\x00", "İ", "Σ", "ß", "\u0301", "\u0307", "\xa0", "中", "🎉", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    mixed = ["".join(draw.choice(kinds) for _ in range(draw.randrange(40))) for _ in range(3000)]
    return [*mixed, "", "KAYSERİ, 2020", *(f"{chr(c)}{mark}x" for c in range(0xC0, 0x250) for mark in ".,;:!? \n")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "other rule"])
def test_encoder_gives_the_library_ids(name, scratch):
    path = os.path.join(FILES, name)
    if name == "other rule":
        path = f"{scratch}/words.json"
        library = Tokenizer(WordLevel({"?": 0, "ab.": 1, ".": 2, "x": 3}, unk_token="?"))
        library.pre_tokenizer = WhitespaceSplit()
        library.save(path)
    library, encoder = Tokenizer.from_file(path), Encoder(path, kept=3000)
    texts = [*odd_texts(), "ab. x ab."]
    for i in range(0, len(texts), 700):
        part = texts[i : i + 700]
        ids, bounds = encoder.encode(pa.array(part))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [x.ids for x in library.encode_batch(part, add_special_tokens=False)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(FILES, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts(spark.createDataFrame(documents(), DOCUMENTS), path, limit=100).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 100) for i, t, *_ in documents()]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_token_files_hold_the_library_ids(spark, scratch):
    path = os.path.join(FILES, "word_bpe_49k.json")
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, text, *_ in sorted(documents(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    write_token_files(spark.createDataFrame(documents(), DOCUMENTS).repartition(3), f"{scratch}/ids", path, end_id=2)
    assert sorted(map(tuple, read_token_files(spark, f"{scratch}/ids").collect()), key=lambda r: r[1]) == want


def test_packing_holds_every_id_once(spark):
    path, capacity = os.path.join(FILES, "byte_bpe_50k.json"), 256
    library = Tokenizer.from_file(path)
    rows = [r for r in documents() if r[0] is not None][:-1]
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows}
    got = pack_documents(spark.createDataFrame(rows, DOCUMENTS).repartition(3), path, 2, capacity).collect()
    for i, own in ids.items():
        parts = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert all(r.ids_crc32 == crc(own[r.start : r.start + r.length]) for r in parts) and sum(r.length for r in parts) == len(own)
        assert len(parts) == -(-len(own) // capacity) and all(r.length == capacity for r in parts[1:])
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / capacity + 1


def fewest(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on sequences: two documents of over half the capacity never share one (Martello and Toth's L2)."""
    size, half = np.arange(len(counts)), capacity // 2
    total = lambda chosen: (int(counts[chosen].sum()), int((counts * size)[chosen].sum()))
    best = 0
    for small in range(1, half + 1):
        alone, _ = total(size > capacity - small)
        large, held = total((size > half) & (size <= capacity - small))
        _, rest = total((size >= small) & (size <= half))
        best = max(best, alone + large + max(0, -(-(rest - large * capacity + held) // capacity)))
    return best


def test_patterns_use_every_length_and_waste_little():
    counts = np.random.default_rng(2).integers(0, 3000, 513)
    counts[0] = 0
    plan = fill(counts, 512)
    used = np.zeros(513, int)
    for lengths, n in plan:
        assert sum(lengths) <= 512
        np.add.at(used, list(lengths), n * np.ones(len(lengths), int))
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= 1.01 * fewest(counts, 512)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], DOCUMENTS)
    assert token_counts(none, os.path.join(FILES, "piece_bpe_32k.model"), 10).count() == 0
    write_token_files(none, f"{scratch}/ids", os.path.join(FILES, "word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, f"{scratch}/ids").count() == 0
    assert pack_documents(none, os.path.join(FILES, "byte_bpe_50k.json"), 2, 64).count() == 0

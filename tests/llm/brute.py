"""Plain Python versions of words, shingles and their sets, and made-up rows for the tests."""

from __future__ import annotations

import random
import re

DOCUMENTS = "doc_id long, text string, lang string, text_hash string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    found = words(text)
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def sentence(seed: int, n: int, kinds: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))


def documents() -> list[tuple]:
    """Made-up documents: near and exact copies, nulls, empty, blank, short and very long texts, a repeated row."""
    base = sentence(1, 300)
    near = [base.replace(f" {w} ", f" x{i} ", 1) for i, w in enumerate(base.split()[20:200:30])]
    odd = [None, "", " \n\t ", "One", "one", "two words", sentence(9, 40_000), "Ünï çödé,  <|endoftext|> it's ok !\x1c\x85 x", "a" * 70_000]
    texts = [base, base, base.upper(), *near, *odd, *(sentence(s, 30 + s) for s in range(20, 60))]
    rows = [(i, text, "en", "other") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, sentence(5, 50), None, None)]

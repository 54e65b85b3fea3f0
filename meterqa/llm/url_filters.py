"""URL filters: all rules matched at once by one bit-parallel automaton.

Rules are globs over a URL's host and path: ``*`` stands for any characters
but ``/``, ``**`` for any characters. Every literal character of every glob is
a bit in one row of 64-bit words. Reading a character shifts all bits, keeps
those whose next literal it is, and keeps the bits that stand before a
wildcard. URLs advance together, a character at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from meterqa.llm.batches import TextColumns, add_text_columns


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and the start of a path, as ``example.com/en/``; subdomains are included."""

    verdict: str
    place: str

    def globs(self) -> tuple[str, str]:
        return f"{self.place}**", f"*.{self.place}**"


# Pages that hold no prose, wherever they are: sign-in and shop forms, feeds, and files of other kinds.
BLOCKED_GLOBS = (
    "**/login**", "**/signin**", "**/wp-admin/**", "**/cart/**", "**/checkout/**", "**/feed/**",
    "**.exe", "**.zip", "**.jpg", "**.png", "**.gif", "**.css", "**.js", "**.xml",
)


class GlobAutomaton:
    """Simulates all ``globs`` over many byte strings at once."""

    def __init__(self, globs: list[str]):
        tokens = [re.findall(rb"\*\*|\*|[^*]", g.encode(), re.S) for g in globs]
        n = sum(1 + sum(not t.startswith(b"*") for t in glob) for glob in tokens)
        self.words = (n + 63) // 64 or 1
        start, any_loop, part_loop = (np.zeros(64 * self.words, bool) for _ in range(3))
        takes = np.zeros((256, 64 * self.words), bool)
        self.ends = []
        bit = -1
        for glob in tokens:
            bit += 1
            start[bit] = True
            for token in glob:
                if token == b"**":
                    any_loop[bit] = True
                elif token == b"*":
                    part_loop[bit] = True
                else:
                    bit += 1
                    takes[token[0], bit] = True
            self.ends.append(bit)
        self.start, self.takes = self._packed(start), self._packed(takes)
        self.stays = np.repeat(self._packed(any_loop | part_loop)[None], 256, 0)
        self.stays[ord("/")] = self._packed(any_loop)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)

    def matches(self, values: list[bytes]) -> np.ndarray:
        """Whether each value (row) fits each glob (column) as a whole."""
        lengths = np.array([len(v) for v in values], np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        codes = np.frombuffer(b"".join(values), np.uint8)
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(values), 1))
        for at, n in enumerate(active):
            code, now = codes[starts[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.takes[code] | now & self.stays[code]
        ends = np.array(self.ends, np.uint64)
        found = np.zeros((len(values), len(self.ends)), bool)
        found[order] = state[:, (ends >> np.uint64(6)).astype(np.int64)] >> (ends & np.uint64(63)) & np.uint64(1) == 1
        return found


def host_and_path(url: bytes) -> tuple[bytes, bytes]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    _, scheme, rest = url.partition(b"://")
    host, path = re.match(rb"([^/?#]*)([^?#]*)", rest).groups() if scheme else (b"", b"")
    return host.lower(), path


def judge_urls(df: DataFrame, url: str, rules: list[UrlRule], blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Of the rules that fit, the one with the longest place wins, the first
    given of equally long ones; ``rule`` is its place. A URL that no rule fits
    is blocked if it fits one of the ``blocked`` globs, and else allowed, as
    is a null or malformed one. Input columns of these names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.place))

    def start() -> TextColumns:
        automaton = GlobAutomaton([g for r in ranked for g in r.globs()] + list(blocked))

        def compute(urls: list[bytes]) -> list[pa.Array]:
            split = [host_and_path(u) for u in urls]
            found = automaton.matches([host + path for host, path in split])
            fits = found[:, : 2 * len(ranked)].reshape(len(urls), -1, 2).any(2)
            fits = np.concatenate([fits, np.ones((len(urls), 1), bool)], 1).argmax(1)
            bad = found[:, 2 * len(ranked) :].any(1)
            best = [ranked[i] if i < len(ranked) else None for i in fits]
            verdicts = [r.verdict if r else "block" if b else "allow" for r, b in zip(best, bad)]
            texts = [pa.array(part, pa.binary()).cast(pa.string()) for part in zip(*split)] if urls else [pa.array([], pa.string())] * 2
            return [*texts, pa.array([r and r.place for r in best], pa.string()), pa.array(verdicts, pa.string())]

        return compute

    return add_text_columns(df, url, [StructField(name, StringType()) for name in ("host", "path", "rule", "verdict")], start)

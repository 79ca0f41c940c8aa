"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

A rule is a glob over the canonical URL, the lower-cased host followed by the path:
`*` stands for any characters but `/`, `**` for any characters. All rules are packed
side by side into 64-bit words, one bit per character. For each character of a URL, one
shift and one mask per word advance every rule (Shift-And); a wildcard is a bit that
stays set. A batch of URLs is matched together, character by character.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ONE = np.uint64(1)


class GlobSet:
    """Finds, for each URL, the first glob in the given order that matches it whole."""

    def __init__(self, globs: Sequence[str]) -> None:
        steps = [self._steps(g) for g in globs]  # per glob: bytes to consume, and wildcards after each
        bits = sum(len(s) for s in steps)
        self.words = max(1, -(-bits // 64))
        self.on = np.zeros((256, self.words), np.uint64)  # states entered on a byte
        self.stay = np.zeros((256, self.words), np.uint64)  # states kept on a byte
        self.first = np.zeros(self.words, np.uint64)  # start states
        self.last: list[tuple[int, np.uint64]] = []
        at = 0
        for glob_steps in steps:
            self._set(self.first, at)
            for state, (byte, loop) in enumerate(glob_steps):
                if state:
                    self._set(self.on[byte], at + state)
                if loop:
                    for b in range(256):
                        if loop == 2 or b != ord("/"):
                            self._set(self.stay[b], at + state)
            end = at + len(glob_steps) - 1
            self.last.append((end // 64, ONE << np.uint64(end % 64)))
            at += len(glob_steps)

    @staticmethod
    def _steps(glob: str) -> list[list[int]]:
        """States of a glob: the byte that leads to each, and its wildcard (0 none, 1 `*`, 2 `**`)."""
        states, data, i = [[0, 0]], glob.encode(), 0
        while i < len(data):
            if data[i] == ord("*"):
                double = data[i + 1 : i + 2] == b"*"
                states[-1][1] = max(states[-1][1], 1 + double)
                i += 1 + double
            else:
                states.append([data[i], 0])
                i += 1
        return states

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= ONE << np.uint64(bit % 64)

    def first_match(self, urls: Sequence[str]) -> np.ndarray:
        """Position of the first matching glob for each URL, -1 without one."""
        data = [u.encode("utf-8", "replace") for u in urls]
        lengths = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-lengths, kind="stable")  # the URLs still running stay in front
        state = np.tile(self.first, (len(data), 1))
        joined = np.frombuffer(b"".join(data), np.uint8)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(data) else lengths
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        for step, n in enumerate(running):
            rows = order[:n]
            byte = joined[starts[rows] + step]
            old = state[rows]
            moved = old << ONE
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[rows] = (moved & self.on[byte]) | (old & self.stay[byte])
        found = np.full(len(data), -1, np.int64)
        for position in range(len(self.last) - 1, -1, -1):
            word, bit = self.last[position]
            found[(state[:, word] & bit) != 0] = position
        return found


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A to Z lower-cased; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; '' without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (`host/path-prefix`) that fits; null where none does.

    A rule fits its own host and every subdomain if the path starts with the rule's path.
    Rules of one length are tried in the given order.
    """
    ranked = sorted(rules, key=lambda r: -len(r))
    globs = GlobSet([g for rule in ranked for g in (f"{rule}**", f"*.{rule}**")])

    @F.pandas_udf("string")
    def match(urls: pd.Series) -> pd.Series:
        found = globs.first_match(list(urls))
        return pd.Series([ranked[k // 2] if k >= 0 else None for k in found], dtype=object)

    return match(F.concat(F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))))


def verdict(rule: Column, blocked: Sequence[str], default: str = "allow") -> Column:
    """`block` or `allow` by the matching rule; the default where no rule fits."""
    return (
        F.when(rule.isNull(), F.lit(default))
        .when(rule.isin(list(blocked)), F.lit("block"))
        .otherwise(F.lit("allow"))
    )

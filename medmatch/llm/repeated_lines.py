"""Remove lines that occur in several documents, keeping them in the first.

Distinct line hashes are dealt into shards.  Each shard numbers its hashes with a minimal perfect hash and keeps, by
number, compact arrays: a fingerprint, the count of documents and the first document.  Documents probe those arrays
with their own distinct lines and get one bit for each; no line text is shuffled or joined.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from medmatch.llm import exchange
from medmatch.llm.hashing import SPACES, first_of_equals
from medmatch.llm.perfect_hash import PerfectHash


class LineIndex:
    """Fingerprints, document counts and first documents of distinct lines, by their perfect hash."""

    def __init__(self, high: np.ndarray, low: np.ndarray, owner: np.ndarray, count: np.ndarray):
        """Entries may repeat a line: counts add up, and the smallest owner stays."""
        order = np.lexsort((owner, low, high))
        high, low, owner, count = high[order], low[order], owner[order], count[order]
        new = np.ones(len(high), np.bool_)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        first = np.flatnonzero(new)
        self.number = PerfectHash(high[first], low[first])
        at = self.number(high[first], low[first])
        self.fingerprint = np.empty(len(first), np.uint32)
        self.count = np.empty(len(first), np.uint32)
        self.owner = np.empty(len(first), np.int64)
        self.fingerprint[at] = low[first].astype(np.uint32)
        self.count[at] = np.add.reduceat(count, first) if len(first) else count
        self.owner[at] = owner[first]

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold each line (0 if it isn't indexed), and the first of them."""
        if not len(self.owner):
            return np.zeros(len(high), np.uint32), np.full(len(high), -1)
        at = self.number(high, low)
        known = (at >= 0) & (self.fingerprint[at] == low.astype(np.uint32))
        return np.where(known, self.count[at], 0), np.where(known, self.owner[at], -1)


def _line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """Hash of each line, stripped and with A-Z in lower case; none if it is shorter than ``min_chars``."""
    keys: list[bytes | None] = []
    for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n"):
        line = line.strip(SPACES)
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode("utf-8", "surrogatepass")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


class Lines:
    """The distinct long lines of a bucket of documents, ascending by hash, and where they stand."""

    def __init__(self, group: pd.DataFrame, min_chars: int):
        keys = [_line_keys(text, min_chars) for text in group["text"]]
        self.sizes = np.array([len(k) for k in keys], np.int64)
        self.long = np.array([k is not None for text in keys for k in text], np.bool_)
        high, low = np.frombuffer(b"".join(k for text in keys for k in text if k), np.uint64).reshape(-1, 2).T
        ids = np.repeat(group["id"].to_numpy(np.int64), self.sizes)[self.long]
        order = np.lexsort((low, high))  # stable, so documents stay in order
        new = first_of_equals(order, high, low)
        first = np.flatnonzero(new)
        self.high, self.low, self.owner = high[order[first]], low[order[first]], ids[order[first]]
        another = first_of_equals(order, high, low, ids)
        self.count = np.add.reduceat(another, first, dtype=np.uint32) if len(first) else np.empty(0, np.uint32)
        #: For each long line its number among the distinct ones, and whether it is only there after the first document.
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        self.later = self.owner[self.number] != ids


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Drop every line that a document with a smaller id holds too.

    Lines are compared without white space at their ends and with A-Z in lower case; those shorter than
    ``min_chars`` always stay, and so do repeats within the document that keeps a line.  Returns ``id, n_lines``
    (before dropping), ``n_dropped, text`` and the string columns ``carry`` for each row with an id.  A null or
    empty text is one empty line, and a text may have any length; rows that share an id count as one document; other columns play no part.
    """
    shards = exchange.shuffle_partitions(docs)
    dealt = exchange.deal_documents(docs, id_col, text_col, carry)

    def ask_lines(group: pd.DataFrame) -> pd.DataFrame:
        lines = Lines(exchange.in_order(group), min_chars)
        shard = lines.high % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        columns = [a[order] for a in (lines.high, lines.low, lines.owner, lines.count)]
        return exchange.packed([
            (k, int(group["bucket"].iloc[0]), [exchange.to_bytes(a[s]) for a in columns])
            for k, s in exchange.by_shard(shard[order], shards)
        ])

    def look_up(asked: pd.DataFrame) -> pd.DataFrame:
        kinds = (np.uint64, np.uint64, np.int64, np.uint32)
        questions = [[exchange.from_bytes(b, k) for b, k in zip(data, kinds, strict=True)] for data in asked["data"]]
        index = LineIndex(*(np.concatenate(column) for column in zip(*questions, strict=True)))
        rows = []
        for shard, bucket, (high, low, own, _) in zip(asked["shard"], asked["bucket"], questions, strict=True):
            count, owner = index.probe(high, low)
            if (earlier := (count > 1) & (owner < own)).any():
                rows.append((shard, bucket, [np.packbits(earlier).tobytes()]))
        return exchange.packed(rows)

    def remove(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = exchange.in_order(group)
        lines, bits = Lines(group, min_chars), dict(zip(answers["shard"], answers["data"], strict=True))
        shard = lines.high % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        earlier = np.zeros(len(order), np.bool_)
        for k, s in exchange.by_shard(shard[order], shards):
            if k in bits:
                earlier[order[s]] = np.unpackbits(np.frombuffer(bits[k][0], np.uint8), count=s.stop - s.start)
        stays = np.ones(len(lines.long), np.bool_)
        stays[lines.long] = ~(lines.later | earlier[lines.number])
        texts, dropped = [], []
        for text, stay in zip(group["text"], np.split(stays, np.cumsum(lines.sizes)[:-1]), strict=True):
            dropped.append(len(stay) - int(stay.sum()))
            texts.append("\n".join(compress(text.split("\n"), stay)) if dropped[-1] else text)
        out = {"id": group["id"], "n_lines": lines.sizes, "n_dropped": dropped, "text": texts}
        return pd.DataFrame(out | {c: group[f"carry_{c}"] for c in carry})

    schema = ", ".join(["id long, n_lines long, n_dropped long, text string", *(f"`{c}` string" for c in carry)])
    answers = exchange.answer(exchange.ask(dealt, ask_lines), look_up)
    return exchange.use(dealt, answers, remove, schema)

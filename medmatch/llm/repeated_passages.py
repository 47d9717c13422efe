"""Remove passages that repeat word for word, within a document or across documents.

Fixed-block anchors find them.  Any run of ``window`` words covers a whole block of ``(window + 1) // 2`` words on
the grid of its own document, so indexing those non-overlapping blocks and probing the index with every rolling
block meets each repeat at least once.  A hit is extended to every window that holds it, and those windows are told
apart by 96 bits of hash, so that false matches are not to be expected in a hundred terabytes.  The windows found to
occur earlier, laid over each other, are the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from medmatch.llm import exchange
from medmatch.llm.hashing import SECOND_BASE, Words, first_of_equals, hash_runs, hash_words

RESULT = "id long, n_words long, n_removed long, text string"


def _rolling_blocks(words: Words, block: int, shards: int) -> tuple[np.ndarray, ...]:
    """Distinct rolling blocks by shard and 32-bit rest of their hash, and what is known of each."""
    first, hashes = hash_runs(words, block)
    key = (hashes >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
    text_start = np.repeat(words.bounds[:-1], np.diff(words.bounds))[first]
    on_grid = (first - text_start) % block == 0
    keys, place, count = np.unique(key, return_inverse=True, return_counts=True)
    indexed = np.zeros(len(keys), np.bool_)
    indexed[place[on_grid]] = True
    return first, place, keys, indexed, count > 1


def _answers(data: pd.DataFrame) -> list[tuple[int, int, list[bytes]]]:
    return list(data[["shard", "bucket", "data"]].itertuples(index=False, name=None))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one.  Runs are judged on the input, not
    on what is left of it.  Returns ``id, n_words, n_removed, text`` for each row with an id, the kept words joined
    by one space.  A null or empty text has no words and gives an empty text; a text shorter than the window keeps
    all of them; a text may have any length; rows that share an id count as one document after the other; other columns play no part.
    """
    block, shards = (window + 1) // 2, exchange.shuffle_partitions(docs)
    dealt = exchange.deal_documents(docs, id_col, text_col)

    def ask_blocks(group: pd.DataFrame) -> pd.DataFrame:
        group = exchange.in_order(group)
        _, _, keys, indexed, again = _rolling_blocks(hash_words(group["text"]), block, shards)
        rest, shard = keys.astype(np.uint32), keys >> np.uint64(32)
        return exchange.packed([
            (k, int(group["bucket"][0]), [exchange.to_bytes(np.diff(rest[s], prepend=np.uint32(0))), np.packbits(indexed[s]).tobytes(), np.packbits(again[s]).tobytes()])
            for k, s in exchange.by_shard(shard, shards)
        ])

    def probe_blocks(asked: pd.DataFrame) -> pd.DataFrame:
        questions = []
        for shard, bucket, (rest, indexed, again) in _answers(asked):
            rest = np.cumsum(exchange.from_bytes(rest, np.uint32), dtype=np.uint32)
            bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(rest)).astype(np.bool_) for b in (indexed, again)]
            questions.append((shard, bucket, rest, *bits))
        index = np.unique(np.concatenate([rest[indexed] for _, _, rest, indexed, _ in questions]))
        if not len(index):
            return exchange.packed([])
        seen, found = np.zeros(len(index), np.int64), []
        for _, _, rest, _, again in questions:
            at = np.minimum(np.searchsorted(index, rest), len(index) - 1)
            hit = index[at] == rest
            seen[at[hit]] += 1 + again[hit]
            found.append((at, hit))
        return exchange.packed([
            (shard, bucket, [np.packbits(hit & (seen[at] > 1)).tobytes()])
            for (shard, bucket, *_), (at, hit) in zip(questions, found, strict=True)
        ])

    def ask_windows(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(answers):
            return exchange.packed([])
        group = exchange.in_order(group)
        words = hash_words(group["text"])
        first, place, keys, _, _ = _rolling_blocks(words, block, shards)
        repeated, bits = np.zeros(len(keys), np.bool_), {shard: data[0] for shard, _, data in _answers(answers)}
        for k, s in exchange.by_shard(keys >> np.uint64(32), shards):
            if k in bits:
                repeated[s] = np.unpackbits(np.frombuffer(bits[k], np.uint8), count=s.stop - s.start)
        hits = np.zeros(len(words.hashes) + 1, np.int64)
        hits[first[repeated[place]] + 1] = 1
        before = np.cumsum(hits)
        start, hashes = hash_runs(words, window)
        near = before[start + window - block + 1] > before[start]
        start, hashes, more = start[near], hashes[near], hash_runs(words, window, SECOND_BASE)[1][near].astype(np.uint32)
        if not len(start):
            return exchange.packed([])
        order = np.lexsort((more, hashes))
        first = np.zeros(len(start), np.bool_)
        first[order[first_of_equals(order, hashes, more)]] = True
        again, start, hashes, more = start[~first], start[first], hashes[first], more[first]
        ids = group["id"].to_numpy()[np.searchsorted(words.bounds, start, "right") - 1]
        shard, bucket = (hashes % np.uint64(shards)).astype(np.int32), int(group["bucket"][0])
        order = np.argsort(shard, kind="stable")
        hashes, more, ids = hashes[order], more[order], ids[order]
        asked = [
            (k, bucket, [exchange.to_bytes(hashes[s]), exchange.to_bytes(more[s]), exchange.to_bytes(np.diff(ids[s], prepend=0))])
            for k, s in exchange.by_shard(shard[order], shards)
        ]
        # A note to the bucket itself: which windows it asked about, and which repeat one of its own.
        note = [exchange.to_bytes(np.diff(start, prepend=0)), exchange.to_bytes(shard), exchange.to_bytes(np.diff(again, prepend=0))]
        return exchange.packed([*asked, (-1 - bucket, bucket, note)])

    def find_earlier(asked: pd.DataFrame) -> pd.DataFrame:
        if asked["shard"].iloc[0] < 0:
            return asked[["shard", "bucket", "data"]]
        questions = _answers(asked)
        hashes, more, ids = (
            np.concatenate([read(data[i]) for _, _, data in questions])
            for i, read in enumerate((
                lambda x: exchange.from_bytes(x, np.uint64),
                lambda x: exchange.from_bytes(x, np.uint32),
                lambda x: np.cumsum(exchange.from_bytes(x, np.int64)),
            ))
        )
        order = np.lexsort((ids, more, hashes))
        new = first_of_equals(order, hashes, more)
        late = np.empty(len(ids), np.bool_)
        late[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
        ends = np.cumsum([len(data[1]) // 4 for _, _, data in questions])
        return exchange.packed([
            (shard, bucket, [np.packbits(part).tobytes()])
            for (shard, bucket, _), part in zip(questions, np.split(late, ends[:-1]), strict=True)
            if part.any()
        ])

    def remove(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = exchange.in_order(group)
        words = hash_words(group["text"])
        found = {shard: data for shard, _, data in _answers(answers)}
        late = np.empty(0, np.int64)
        note = found.pop(-1 - int(group["bucket"][0]), None)
        if note is not None:
            start, late = (np.cumsum(exchange.from_bytes(note[i], np.int64)) for i in (0, 2))
            shard = exchange.from_bytes(note[1], np.int32)
            order = np.argsort(shard, kind="stable")
            slices = ((found[k][0], start[order[s]]) for k, s in exchange.by_shard(shard[order], shards) if k in found)
            earlier = [at[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(np.bool_)] for bits, at in slices]
            late = np.concatenate([late, *earlier])
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, late, 1)
        np.add.at(change, late + window, -1)
        stays = np.cumsum(change)[:-1] == 0
        rows = []
        for i, key in enumerate(group["id"]):
            low, high = words.bounds[i], words.bounds[i + 1]
            kept = low + np.flatnonzero(stays[low:high])
            text = b" ".join([words.data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)])
            rows.append((key, high - low, high - low - len(kept), text.decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "text"])

    repeated = exchange.answer(exchange.ask(dealt, ask_blocks), probe_blocks)
    earlier = exchange.answer(exchange.use(dealt, repeated, ask_windows, exchange.PACKED), find_earlier)
    return exchange.use(dealt, earlier, remove, RESULT)

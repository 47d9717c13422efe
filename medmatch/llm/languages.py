"""Tell a text's language by how well labelled text explains it.

For each language, a suffix automaton holds every substring of a sample of labelled text.  A text is parsed into the
longest phrases found there; the language that needs the fewest phrases, relative to what it needs for text of its
own, wins (cross-parsing entropy after Ziv and Merhav).  Phrases end with their word, so each distinct word of a
batch is parsed once, and all of them side by side.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts worked on at a time in a task.
SLICE = 250
#: Up to 300 characters that end with a word, or else a part of a longer word.
PASSAGE = r"(?s)\S.{0,299}(?!\S)|\S{1,300}"


#: Longer words are cut, so that text without spaces is parsed side by side too.
LONGEST_WORD = 64


def words_of(texts: pa.Array) -> pa.Array:
    """The words of each text, none for null; long ones in pieces."""
    cut = pc.replace_substring_regex(pc.fill_null(texts, ""), rf"(\S{{{LONGEST_WORD}}})", r"\1 ")
    return pc.utf8_split_whitespace(cut)


def letters_of(words: pa.Array) -> pa.Array:
    """The letters of each word in lower case, with a space at either end; empty without letters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", "")
    spaced = pc.binary_join_element_wise("", letters, "", " ")
    return pc.if_else(pc.equal(letters, ""), "", spaced)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of the text; 0 is its start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class Phrases:
    """Counts the phrases that words take when parsed greedily into the longest substrings of a sample."""

    def __init__(self, sample: bytes):
        moves = suffix_automaton(sample)
        self.code = np.zeros(256, np.int64)  # 0: a byte that the sample lacks
        used = np.unique(np.frombuffer(sample, np.uint8))
        self.code[used] = np.arange(1, len(used) + 1)
        self.moves = np.zeros((len(moves), len(used) + 1), np.int32)
        for state, row in enumerate(moves):
            self.moves[state, self.code[list(row)]] = list(row.values())

    def count(self, words: pa.Array) -> np.ndarray:
        """Phrases of each word; a byte that the sample lacks is a phrase of its own."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        data, sizes = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, longer = offsets[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        phrases, state = np.zeros(len(words), np.int64), np.zeros(len(words), np.int32)
        for i, n in enumerate(longer):  # the n words that have a byte i
            code = self.code[data[starts[:n] + i]]
            step = self.moves[state[:n], code]
            ends = (step == 0) | (state[:n] == 0)
            phrases[:n] += ends
            state[:n] = np.where(step == 0, self.moves[0, code], step)
        out = np.empty_like(phrases)
        out[order] = phrases
        return out


class CrossParser:
    """The samples of several languages, and the phrases that each needs for a byte of its own text."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names, self.phrases, rates = [name for name, _ in samples], [], []
        for _, sample in samples:
            words = letters_of(words_of(pa.array([sample], pa.string())).flatten())
            cut = max(1, len(words) * 4 // 5)
            self.phrases.append(Phrases("".join(words[:cut].to_pylist()).encode()))
            rest = pa.array(words[cut:].to_pylist() or words.to_pylist(), pa.string())
            rates.append(self.phrases[-1].count(rest).sum() / max(1, pc.sum(pc.binary_length(rest)).as_py() or 0))
        self.rates = np.maximum(np.array(rates), 1e-9)

    def judge(self, texts: pa.Array) -> list[tuple[str, float]]:
        """The best language of each text, and by what share it beats the second."""
        words = words_of(texts)
        flat = words.flatten().dictionary_encode()
        letters = letters_of(flat.dictionary)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]).astype(np.int64)
        place = flat.indices.to_numpy(zero_copy_only=False)
        cost = np.zeros((len(texts), len(self.names)))
        for i, phrases in enumerate(self.phrases):
            total = np.concatenate([[0], np.cumsum(phrases.count(letters)[place])])
            cost[:, i] = (total[bounds[1:]] - total[bounds[:-1]]) / self.rates[i]
        out = []
        for row in cost:
            order = np.argsort(row, kind="stable")
            if not row.any():
                out.append((UNKNOWN, 0.0))
            else:
                out.append((self.names[order[0]], float(1 - row[order[0]] / row[order[1]]) if len(order) > 1 else 1.0))
        return out


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts: int = 100, passages: int = 100
) -> tuple[tuple[str, str], ...]:
    """A sample of labelled text per language, ascending by name: the model.

    At most ``texts`` documents per language are drawn by a hash of their id, and cut whole into passages of up to 300
    characters.  ``passages`` of these are drawn, by hash too and from all documents in turn, so a passage late in a
    text counts as much as its first.  Rows with a null id, text or language teach nothing; repeated rows teach once,
    but each takes a place among the ``texts``.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("id is not null and text is not null and lang is not null")
    hashed = usable.select("id", "lang", F.xxhash64("id").alias("draw"))
    places = hashed.selectExpr("id", "lang", "row_number() over (partition by lang order by draw, id) as place").where(F.col("place") <= texts)
    chosen = places.groupBy("id", "lang").agg(F.min("place").alias("place"))
    cut = usable.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "place", F.explode(F.regexp_extract_all("text", F.lit(PASSAGE), F.lit(0))).alias("passage")).distinct()
    turns = cut.selectExpr("*", "row_number() over (partition by lang, place order by xxhash64(passage), passage) as turn")
    drawn = turns.selectExpr("*", "row_number() over (partition by lang order by turn, place) as n").where(F.col("n") <= passages)
    rows = sorted(drawn.select("lang", "n", "passage").collect())
    return tuple((lang, "\n".join(r.passage for r in rows if r.lang == lang)) for lang in sorted({r.lang for r in rows}))


def predict_language(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct ``lang, score`` of a whole text: the best language, and by what share it beats the second (0 to 1).

    ``und`` with score 0 stands for a null text, one without letters, or no learned language.  Between equally good
    languages the first by name wins.  Very long texts count whole, and repeated rows get the same answer.
    """

    @F.arrow_udf("lang string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        found = [x for i in range(0, len(texts), SLICE) for x in _parser(samples).judge(texts.slice(i, SLICE))]
        # Workers outlive their task, and what Arrow keeps for them adds up.
        pa.default_memory_pool().release_unused()
        langs, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return judge(text)

"""Byte-pair encoding of words, with the frequent ones looked up in an automaton.

Text falls into words at white space, and a word's tokens don't depend on its neighbours.  The words that make up at
least one in three millions of a corpus are encoded once, compiled into a minimal automaton and stored with their tokens in one
file, which all workers of a machine map into memory.  Every other word is encoded where it occurs, by the same merges,
so the tokens are those of the vocabulary whatever the automaton holds.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medmatch.functions.columns import WHITESPACE_CLASS
from medmatch.llm.pair_merges import PairMerges
from medmatch.llm.word_automaton import WordAutomaton, compile_words
from medmatch.sources.tables import stage

#: A frequent word is one of so many; there can't be more frequent words than that.
ONE_IN = 3_000_000
#: Longer words, in bytes, are never looked up.
LONGEST = 64
#: Texts worked on at a time.
SLICE = 2000


class WordMerges:
    """Encodes words by a vocabulary file of the tokenizers library that folds case, given as its text."""

    def __init__(self, vocabulary: str):
        library, described = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        ids, word_end = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.tokens = [token for token, _ in sorted((ids | self.special).items(), key=lambda item: item[1])]
        merges = enumerate(described["model"]["merges"])
        self.merges = PairMerges((ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in merges)
        letters = _byte_letters()
        #: The token of each byte inside a piece, and of each byte that ends one.
        self.bytes = np.array([[ids[letter] for letter in letters], [ids[letter + word_end] for letter in letters]], np.int64)
        self._byte_of = np.zeros(0x200, np.uint8)
        self._byte_of[[ord(letter) for letter in letters]] = np.arange(256)
        self._normal, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._ascii_pieces = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n")
        self._breaks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")|" + WHITESPACE_CLASS)

    def encode(self, words: list[str]) -> pa.ListArray:
        """The token ids of texts without ASCII white space."""
        ascii_words, others, specials = [""] * len(words), [], []
        for i, word in enumerate(words):
            if word.isascii() and "<|" not in word:
                ascii_words[i] = word
            else:
                for part in filter(None, self._breaks.split(word)):
                    (specials if part in self.special else others).append((i, len(specials) + len(others), part))
        found = [self._merge(*self._pieces_of_ascii(ascii_words))] if words else []
        if others:
            piece, data, lengths = self._pieces_of_any([part for _, _, part in others])
            of_part, _, tokens = self._merge(piece, data, lengths)
            owner, place, _ = zip(*others)
            found.append((np.array(owner)[of_part], np.array(place)[of_part], tokens))
        found.append(tuple(np.array([x[k] if k < 2 else self.special[x[2]] for x in specials], np.int64) for k in range(3)))
        owner, place, tokens = (np.concatenate([x[k] for x in found]) for k in range(3))
        order = np.lexsort((place, owner))
        bounds = np.searchsorted(owner[order], np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens[order], pa.int32()))

    def _pieces_of_ascii(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word of each piece, the bytes of all pieces, and their lengths; found in one go, with a line feed after each word."""
        pieces = self._ascii_pieces.findall("\n".join([*words, ""]).lower())
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends_word = data[np.cumsum(lengths) - 1] == 10
        return np.cumsum(ends_word)[~ends_word], data[data != 10], lengths[~ends_word]

    def _pieces_of_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for words of any letters, which the library folds and splits, with a space between them."""
        normal = self._normal(" ".join(words))
        pieces = self._split(normal)
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
        starts = np.fromiter((start for _, (start, _) in pieces), np.int64, len(pieces))
        letters = np.frombuffer("".join(piece for piece, _ in pieces).encode("utf-16-le"), np.uint16)
        return np.searchsorted(spaces, starts), self._byte_of[letters], np.fromiter((len(piece) for piece, _ in pieces), np.int64, len(pieces))

    def _merge(self, word: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of all pieces by word and place; piece i is a part of ``word[i]`` and the next ``lengths[i]`` bytes."""
        part, ends = self.bytes[0][data], np.cumsum(lengths) - 1
        part[ends] = self.bytes[1][data[ends]]
        tokens, piece = self.merges.merge(part, lengths)
        return word[piece], piece, tokens


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own where that is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


@lru_cache(maxsize=1)
def _merges(vocabulary: str) -> WordMerges:
    return WordMerges(vocabulary)


def _words(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """A few texts at a time, each as the list of its words, and all these words."""
    for i in range(0, max(1, len(texts)), SLICE):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.slice(i, SLICE), ""))
        yield lists, lists.flatten()


def frequent_words(texts: DataFrame, text_col: str = "text", one_in: int = ONE_IN) -> list[bytes]:
    """The words that make up at least one in ``one_in`` of all words, in ascending order: ``one_in`` of them at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _words(batch.column(0)):
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.binary()), found.field(1)], ["word", "n"])

    found = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "word binary, n long")
    counts = stage(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where((F.col("n") * one_in >= total) & F.octet_length("word").between(1, LONGEST))
    return sorted(bytes(row[0]) for row in frequent.select("word").collect())


class WordPairs:
    """Column expressions that encode text and decode token ids; ``path`` is a vocabulary of the tokenizers library."""

    def __init__(self, path: str, texts: DataFrame, text_col: str = "text", one_in: int = ONE_IN):
        context = texts.sparkSession.sparkContext
        with open(path, encoding="utf-8") as file:
            vocabulary = file.read()
        words, merges = frequent_words(texts, text_col, one_in), WordMerges(vocabulary)
        tokens, automaton = merges.encode([word.decode() for word in words]), compile_words(words)
        packed = np.concatenate(([len(automaton), len(words)], automaton, tokens.offsets.to_numpy(), tokens.values.to_numpy())).astype(np.int64)
        # Spark serves this file to every executor, so it has to outlast the jobs that use it.
        self._file = f"words-{uuid.uuid4().hex}.npy"
        stored = os.path.join(tempfile.mkdtemp(prefix="medmatch-words-"), self._file)
        np.save(stored, packed)
        context.addFile(stored)
        # The vocabulary has a fixed size of a few megabytes.
        self._vocabulary = context.broadcast(vocabulary)

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text as ``array<int>``; a null or empty text has none."""
        file, vocabulary = self._file, self._vocabulary

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            merges, packed = _merges(vocabulary.value), np.load(SparkFiles.get(file), mmap_mode="r")
            size, words = int(packed[0]), int(packed[1])
            automaton, bounds = WordAutomaton(packed[2 : 2 + size]), packed[2 + size : 3 + size + words]
            frequent = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(packed[3 + size + words :], pa.int32()))
            done = pa.concat_arrays([_encode_slice(lists, flat.dictionary_encode(), automaton, frequent, merges) for lists, flat in _words(texts)])
            pa.default_memory_pool().release_unused()  # workers outlive their task, and what Arrow keeps adds up
            return done

        return encode_texts(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The tokens that ids stand for, joined by spaces as the library does; null ids give an empty text."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            merges = _merges(vocabulary.value)
            tokens = pa.array(merges.tokens)
            parts = (ids.slice(i, SLICE) for i in range(0, max(1, len(ids)), SLICE))
            return pa.concat_arrays([pc.binary_join(pa.ListArray.from_arrays(_bounds(part), tokens.take(part.flatten())), " ") for part in parts])

        return decode_ids(ids)


def little_endian(ids: Column) -> Column:
    """Each list of token ids as 32-bit numbers, lowest byte first."""

    @F.arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        values, bounds = ids.flatten().to_numpy().astype("<i4"), _bounds(ids).to_numpy().astype(np.int64) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(values)]).cast(pa.binary())

    return pack(ids)


def _bounds(lists: pa.Array) -> pa.Array:
    """Where each list starts in the flattened array, and the end; a null list is empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())


def _encode_slice(lists: pa.Array, words: pa.DictionaryArray, automaton: WordAutomaton, frequent: pa.ListArray, merges: WordMerges) -> pa.Array:
    """The token ids of each text: frequent words by their number, the others one by one."""
    distinct = words.dictionary
    starts = np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset :][: len(distinct) + 1].astype(np.int64)
    data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    number = automaton.numbers(data, starts[:-1], np.diff(starts))
    unseen = np.flatnonzero(number < 0)
    number[unseen] = len(frequent) + np.arange(len(unseen))
    others = merges.encode(distinct.take(pa.array(unseen)).to_pylist())
    tokens = pa.concat_arrays([frequent, others]).take(pa.array(number[words.indices.to_numpy()]))
    at = _bounds(tokens).take(_bounds(lists))
    return pa.ListArray.from_arrays(at, tokens.flatten())

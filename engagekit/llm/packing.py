"""Packing tokenised documents into fixed-length training sequences by
concatenating and cutting.

The corpus is read as one long stream of token ids, each document followed
by an end id, and cut every ``length`` ids. Nothing is padded but the last
sequence, and no document moves: the first pass stores every document's ids
with their place in its partition and the partition totals; a running sum
over the totals (one row per partition) turns that into a global place; the
second pass cuts each partition where a multiple of ``length`` falls. A
sequence that spans partitions comes out in parts, its boundary records,
which ``sequences`` joins.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagekit.llm.text import read
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

LENGTH = 4096
END_ID = 2
_KNOWN_PIECES = 200_000  # words, or parts of them, whose ids a worker remembers before it drops the less used half


class _Numbers(dict):
    """Numbers pieces of text in the order in which they are first looked up; ``new`` lists those since it was emptied."""

    def __init__(self, pieces: Iterable[str] = ()):
        super().__init__((p, i) for i, p in enumerate(pieces))
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


_WORD = re.compile(r"[^ \t-\r]+")
# What a tokenizer with the rule _SPLIT encodes on its own, in words of ASCII and Latin-1 letters. A word with any other
# character, or with "|" as in "<|endoftext|>", stays whole.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_ODD = re.compile(rf"[^\x00-{{}}~\x7f{_LETTERS}]")
_PART = re.compile(rf"[{_LETTERS}]+|[0-9]|'(?:[sStTmMdD]|[rRvV][eE]|[lL][lL])|[^ \t-\r0-9{_LETTERS}]+")
_ODD_WORD_OR_PART = re.compile(
    rf"(?<![^ \t-\r])[\x00-\x08\x0e-\x1f!-{{}}~\x7f{_LETTERS}]*+[^ \t-\r]+|{_PART.pattern}")
_BLANK, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = np.array([_BLANK if c in " \t\n\v\f\r" else _DIGIT if c in "0123456789" else _LETTER if re.match(f"[{_LETTERS}]", c)
                   else _SIGN for c in map(chr, range(256))], dtype=np.uint8)


def _parts(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """What ``_PART`` finds in texts without an ``_ODD`` character, as lower-case Latin-1, and the number of parts of each.

    All texts are cut at once, where the kind of character changes.
    """
    data = np.frombuffer("\n".join([*texts, "\n"]).lower().encode("latin-1"), np.uint8)  # two more characters at least
    kinds = _KINDS[data]
    begins = kinds == _DIGIT
    begins[0] = True
    begins[1:] |= kinds[1:] != kinds[:-1]
    # an apostrophe that starts a part takes s, t, m, d, re, ve or ll with it
    marks = np.flatnonzero(begins & (data == ord("'")))
    after, then = data[marks + 1], data[marks + 2]
    two = np.isin(after, np.frombuffer(b"stmd", np.uint8))
    three = np.isin(after, np.frombuffer(b"rv", np.uint8)) & (then == ord("e")) | (after == ord("l")) & (then == ord("l"))
    begins[marks[two | three] + 1] = False
    begins[marks[two] + 2] = True
    begins[marks[three] + 3] = True
    filled = kinds != _BLANK
    bounds = np.append(np.flatnonzero(begins[filled]), np.count_nonzero(filled)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data[filled])])
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return found, np.diff(np.searchsorted(np.flatnonzero(begins & filled), ends), prepend=0)


def _splits_words(tokenizer: Tokenizer) -> bool:
    """Whether the parts that ``_PART`` finds are encoded on their own, each closed by a token that ends in ``</w>``."""
    def steps(part: object, name: str) -> list[dict]:
        return json.loads(part.__getstate__()).get(name, []) if part else []

    normalizers, splits = steps(tokenizer.normalizer, "normalizers"), steps(tokenizer.pre_tokenizer, "pretokenizers")
    return ([n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
            and [s["type"] for s in splits] == ["Split", "ByteLevel"] and splits[0]["pattern"] == {"Regex": _SPLIT}
            and not splits[1]["add_prefix_space"] and getattr(tokenizer.model, "end_of_word_suffix", None) == "</w>"
            and all("|" in t.content for t in tokenizer.get_added_tokens_decoder().values()))


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, piece by piece.

    Such a tokenizer never looks across a blank, so the ids of a text are
    those of its words in order, and a word that comes again is looked up.
    If the tokenizer also parts words from punctuation, their parts are
    looked up, of which there are fewer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        self.tokenizer = Tokenizer.from_file(path)
        self.closing = None  # whether a token ends a part; None if words are looked up whole
        if _splits_words(self.tokenizer):
            tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
            self.closing = np.array([t is not None and t.endswith("</w>") for t in tokens])
        self.numbers = _Numbers()
        self.sizes, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)  # by number of the piece
        self.ids = np.zeros(0, np.int32)  # of all pieces, in the order of their numbers

    def _forget_rare(self) -> None:
        kept = np.zeros(len(self.uses), dtype=bool)
        kept[np.argsort(-self.uses, kind="stable")[:_KNOWN_PIECES // 2]] = True
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.sizes, self.uses = self.sizes[kept], self.uses[kept]
        self.numbers = _Numbers(compress(self.numbers, kept))

    def _number(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces of the texts in order, and how many pieces each text has."""
        odd = np.array([self.closing is None or not t or _ODD.search(t) is not None for t in texts], dtype=bool)
        # upper case makes no difference to the tokenizer, but more pieces
        parts, sizes = _parts([t for t, o in zip(texts, odd) if not o])
        parts = parts.dictionary_encode()  # so that each part is looked up once
        known = np.fromiter((self.numbers[p.decode("latin-1")] for p in parts.dictionary.to_pylist()), np.int64)
        find = _WORD.findall if self.closing is None else _ODD_WORD_OR_PART.findall
        split = [find(t) if t else [] for t, o in zip(texts, odd) if o]
        counts = np.zeros(len(texts), dtype=np.int64)
        counts[~odd], counts[odd] = sizes, [len(ws) for ws in split]
        order = np.empty(counts.sum(), dtype=np.int64)
        of_odd = np.repeat(odd, counts)
        order[~of_odd] = known[parts.indices.to_numpy()]
        order[of_odd] = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        return order, counts

    def _is_part(self, piece: str) -> bool:
        return self.closing is not None and not _ODD.search(piece)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        sizes, ids = [self.sizes], [self.ids]
        for i in range(0, len(new), 2048):  # an encoding holds far more than its ids
            for parts, run in groupby(new[i:i + 2048], self._is_part):
                # parts are encoded as one text, which takes half the time, and told apart by their closing tokens
                texts = [" ".join(run)] if parts else list(run)
                found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                ids.append(np.fromiter(chain.from_iterable(found), np.int32))
                sizes.append(np.diff(np.flatnonzero(self.closing[ids[-1]]), prepend=-1) if parts
                             else np.fromiter(map(len, found), np.int64, len(found)))
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by ``end_id``, and the number of ids of each."""
        if len(self.numbers) > _KNOWN_PIECES:
            self._forget_rare()
        order, counts = self._number(texts)
        until = np.cumsum(counts)
        self._learn()
        self.uses += np.bincount(order, minlength=len(self.uses))
        # an end mark after each text is one more "piece", numbered after the known ones
        order = np.insert(order, until, len(self.sizes))
        sizes, pool = np.append(self.sizes, 1), np.append(self.ids, np.int32(end_id))
        each = sizes[order]
        ends = np.cumsum(each)
        starts = (np.cumsum(sizes) - sizes)[order]
        ids = pool[np.repeat(starts - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(ends[until + np.arange(len(texts))], prepend=0)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks know the pieces of earlier ones."""
    return WordTokenizer(path)


def _lists(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(ids.astype(np.int32)))


def _slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``size`` bytes, so memory follows neither batch nor table."""
    start = held = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        held += length or 0
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, part, before, ids): the ids of each document and where they stand in its partition.

    ``tokenizer_path`` must be readable on every executor. Store the result
    before using ``part`` and ``before``: another run may split differently.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text")
            for start, stop in _slices(texts):
                ids, sizes = tokenizer.encode(texts.slice(start, stop - start).to_pylist(), end_id)
                places = before + np.cumsum(sizes) - sizes
                before += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(np.full(len(sizes), part, np.int64)),
                     pa.array(places), _lists(ids, sizes)], names=["doc_id", "part", "before", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, part bigint, before bigint, ids array<int>")


def place(tokens: DataFrame) -> DataFrame:
    """(doc_id, place, ids): the global place of each document's first id in the stream."""
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return tokens.join(F.broadcast(offsets), "part").select(  # one row per partition
        "doc_id", (F.col("offset") + F.col("before")).alias("place"), "ids")


def _checksums(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """CRC-32 of each run of ids, as unsigned little-endian 32-bit numbers."""
    ends = np.cumsum(sizes)
    ids = ids.astype("<u4")
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.int64())


def _cut_batch(batch: pa.RecordBatch, length: int, checksums: bool = False) -> pa.RecordBatch:
    places = batch.column("place").to_numpy()
    lists = batch.column("ids")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(bounds)
    first = places // length
    count = (places + sizes - 1) // length - first + 1
    row = np.repeat(np.arange(len(sizes)), count)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.maximum(sequence * length, places[row])
    end = np.minimum((sequence + 1) * length, places[row] + sizes[row])
    values = lists.values.to_numpy()[bounds[0]:bounds[-1]]  # pieces of a batch are as contiguous as its documents
    size = end - begin
    ids = {"length": pa.array(size), "ids_crc32": _checksums(values, size)} if checksums else {"ids": _lists(values, size)}
    return pa.RecordBatch.from_pydict(
        {"doc_id": batch.column("doc_id").take(pa.array(row)), "start": pa.array(begin - places[row]), **ids,
         "doc_tokens": pa.array(sizes[row]), "sequence_id": pa.array(sequence), "offset": pa.array(begin - sequence * length)})


def cut(placed: DataFrame, length: int = LENGTH, checksums: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: doc_id; start, the ids of its document before the piece; ids;
    doc_tokens, all ids of the document with the end id; sequence_id; offset,
    the piece's place in the sequence. With ``checksums``, length and
    ids_crc32 stand for the ids, which then don't leave the task.
    """
    described = "length bigint, ids_crc32 bigint" if checksums else "ids array<int>"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _cut_batch(batch, length, checksums)

    return placed.mapInArrow(
        pieces, f"doc_id bigint, start bigint, {described}, doc_tokens bigint, sequence_id bigint, offset bigint")


def _join_neighbours(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Pieces that follow each other in a sequence as one row."""
    sequence, offset = pieces.column("sequence_id").to_numpy(), pieces.column("offset").to_numpy()
    bounds = pieces.column("ids").offsets.to_numpy().astype(np.int64)
    sizes = np.diff(bounds)
    fresh = np.ones(len(sizes), dtype=bool)
    fresh[1:] = (sequence[1:] != sequence[:-1]) | (offset[1:] != offset[:-1] + sizes[:-1])
    first = np.flatnonzero(fresh)
    ends = np.append(first[1:], len(sizes))
    doc_ids = pa.ListArray.from_arrays(pa.array(np.append(first, len(sizes)).astype(np.int32)), pieces.column("doc_id"))
    values = pieces.column("ids").values.to_numpy()[bounds[0]:bounds[-1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(sequence[first]), pa.array(offset[first]), doc_ids, _lists(values, bounds[ends] - bounds[first])],
        names=["sequence_id", "offset", "doc_ids", "ids"])


def sequences(placed: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per sequence: sequence_id, doc_ids (of its pieces in order) and ids.

    Sequences that lie within one batch of one task come out whole, without
    a shuffle; only the parts of those that don't are brought together.
    """
    def cut_and_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # both steps in one function, since Spark starts a Python process for each
            yield _join_neighbours(_cut_batch(batch, length))

    parts = placed.mapInArrow(cut_and_join, "sequence_id bigint, offset bigint, doc_ids array<bigint>, ids array<int>")
    whole = F.size("ids") == length
    joined = parts.where(~whole).groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_ids", "ids"))).alias("parts"))  # at most `length` ids
    return parts.where(whole).select("sequence_id", "doc_ids", "ids").unionByName(joined.select(
        "sequence_id", F.flatten("parts.doc_ids").alias("doc_ids"), F.flatten("parts.ids").alias("ids")))


def stored_stream(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, place, ids) of every row of ``docs`` (doc_id, text), for ``cut`` or ``sequences``.

    A NULL or empty text still has its end id. Repeated rows are packed as
    often as they come; a NULL doc_id is kept. Other columns are ignored. An
    empty table gives an empty stream.
    """
    return place(materialize(tokenize(docs, tokenizer_path, end_id), fresh_location(docs.sparkSession, "tokens")))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies, with a checksum of its ids."""
    return cut(stored_stream(read(spark, base_dir, "documents"), default_tokenizer()), checksums=True)

"""Byte-pair encoding of a corpus by a table of its distinct words, and decoding by a table of pieces."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sift.llm.common import annotated

#: A word with the space before it, or white space. Byte-level tokenizers never merge across these borders.
WORD = r"(?U) ?\S+|\s+(?!\S)|\s+"
#: Words of one chunk of documents, about; a longer text is a chunk of its own.
CHUNK_WORDS = 1 << 19


def _words(text: Column, special: list[str]) -> Column:
    """Words of a text in order; strings that the tokenizer reads as one special piece are words of their own."""
    if not special:
        return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    marks = "|".join(f"\\Q{s}\\E" for s in special)
    parts = F.when(text.rlike(marks), F.split(text, f"(?<={marks})|(?={marks})")).otherwise(F.array(text))
    return F.flatten(F.transform(parts, lambda part: F.regexp_extract_all(part, F.lit(WORD), F.lit(0))))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, pa.DictionaryArray]]:
    """(key, documents, words per document, words as numbers in the chunk's list of distinct words)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("words")), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(batch):
            done = ends[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(ends, done + CHUNK_WORDS, "right")))
            part = batch.slice(row, last - row)
            words = part.column("words").flatten().dictionary_encode()
            digest = hashlib.blake2b(digest_size=8)
            for array in (part.column("at"), words.indices):
                digest.update(np.ascontiguousarray(array.to_numpy(zero_copy_only=False)))
            yield int.from_bytes(digest.digest(), "little", signed=True), part, np.diff(ends[row:last], prepend=done), words
            row = last


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, packed: bytes of equal rank side by side, as most high ones are 0."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n).T.copy().view("<u4")[:, 0]


def _list_of(words: pa.DictionaryArray, lists: int) -> np.ndarray:
    """The list that each distinct word belongs to, the same for all chunks."""
    return pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(lists)


def _distinct_words(lists: int):
    """The distinct words of each chunk, one row for each list that they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, _, words in _chunks(batches):
            belongs = _list_of(words, lists)
            order = np.argsort(belongs, kind="stable")
            text = words.dictionary.take(pa.array(order)).cast(pa.large_binary())
            ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
            held, first = np.unique(belongs[order], return_index=True)
            rows = [(key, int(h), int(b - a), int(ends[b] - ends[a]), _pack(np.diff(ends[a : b + 1])), pa.compress(text.buffers()[2][ends[a] : ends[b]], "zstd", asbytes=True))
                    for h, a, b in zip(held, first, [*first[1:], len(text)])]
            yield pa.RecordBatch.from_pylist([dict(zip(_WORDS.names, r)) for r in rows], schema=_WORDS)

    return run


_WORDS = pa.schema({"chunk": pa.int64(), "list": pa.int32(), "n": pa.int32(), "n_bytes": pa.int64(), "lengths": pa.binary(), "words": pa.binary()})
_IDS = pa.schema({"chunk": pa.int64(), "list": pa.int32(), "n": pa.int32(), "n_ids": pa.int32(), "lengths": pa.binary(), "ids": pa.binary()})


def _encode(model: str):
    """Piece ids of all words. The rows of a list lie together, so each of its words is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        current, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["list"] != current:
                    current, known = row["list"], {}
                ends = np.cumsum(_unpack(row["lengths"], row["n"])).tolist()
                text = pa.decompress(row["words"], row["n_bytes"], "zstd", asbytes=True)
                words = [text[a:b] for a, b in zip([0, *ends], ends)]
                fresh = [w for w in words if w not in known]
                encoded = tokenizer.encode_batch([w.decode() for w in fresh], add_special_tokens=False)
                known.update(zip(fresh, (np.array(e.ids, np.uint32) for e in encoded)))
                ids = [known[w] for w in words]
                flat = np.concatenate(ids)
                values = row["chunk"], row["list"], row["n"], len(flat), _pack(np.array([len(i) for i in ids])), _pack(flat)
                yield pa.RecordBatch.from_pylist([dict(zip(_IDS.names, values))], schema=_IDS)

    return run


def _numbered_documents(lists: int):
    """Each chunk's documents, with their words as packed numbers in the order in which they first occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, part, counts, words in _chunks(batches):
            ids = part.column("doc_id")
            packed = [_pack(words.indices.to_numpy()), len(words.dictionary), _pack(_list_of(words, lists))]
            columns = [pa.array([key]), pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([counts], pa.list_(pa.int64())), *(pa.array([x]) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "doc_ids", "counts", "numbers", "n_words", "lists"])

    return run


def _joined_with(add: Callable[[pa.RecordBatch], list[pa.Array]], names: list[str]):
    """``_joined`` with more columns that ``add`` derives from its result."""

    def run(documents: pa.Table, words: pa.Table) -> pa.Table:
        batches = _joined(documents, words).combine_chunks().to_batches()
        batches = [pa.RecordBatch.from_arrays([*b.columns, *add(b)], names=[*b.schema.names, *names]) for b in batches]
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(batches)

    return run


def _joined(documents: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a chunk's words in the places of these words."""
    kind = documents.schema.field("doc_ids").type.value_type
    row, answers = documents.to_pylist(), words.sort_by("list").to_pylist()
    if len(row) != 1 or sum(a["n"] for a in answers) != row[0]["n_words"]:
        raise RuntimeError("the documents changed between two readings; store them before encoding")
    row, none = row[0], np.zeros(0, np.uint32)
    lengths = np.concatenate([none, *(_unpack(a["lengths"], a["n"]) for a in answers)])
    ids = np.concatenate([none, *(_unpack(a["ids"], a["n_ids"]) for a in answers)])
    table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids.astype(np.int32)))
    place = np.empty(row["n_words"], np.int64)
    place[np.argsort(_unpack(row["lists"], row["n_words"]), kind="stable")] = np.arange(row["n_words"])
    counts = np.array(row["counts"], np.int64)
    places = place[_unpack(row["numbers"], int(counts.sum()))]
    ends = np.concatenate([[0], np.cumsum(lengths[places], dtype=np.int64)])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.table([pa.array(row["doc_ids"], kind), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(pa.array(places)).flatten())], names=["doc_id", "ids"])


def encode(docs: DataFrame, tokenizer: Tokenizer, add: Callable[[pa.RecordBatch], list[pa.Array]] = lambda batch: [], columns: str = "") -> DataFrame:
    """Token ids of each text: (doc_id, ids), as ``tokenizer`` gives them without added special tokens.

    ``tokenizer`` is of the byte-level kind. ``docs`` has doc_id and text; other columns are ignored.
    ``add`` may derive further ``columns`` from every batch of the result, in the same task.
    NULL and empty texts have no ids. Rows are encoded each on its own, so repeated rows give repeated results.

    Spark splits texts into words. A chunk of documents keeps its distinct words, and its texts as
    numbers of these words. By a hash, every word belongs to one of many lists. All chunks' words of a
    list are brought together, where each distinct word is encoded once; the ids go back to the chunks
    and take the places of the numbers. What is moved is distinct words and packed numbers, never a row
    for each occurrence of a word.

    ``docs`` is read twice and must give the same rows in the same order, as stored tables do.
    """
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    lists = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("at"), _words(F.col("text"), special).alias("words"))
    distinct = words.mapInArrow(_distinct_words(lists), "chunk bigint, list int, n int, n_bytes bigint, lengths binary, words binary")
    encoded = distinct.repartition("list").sortWithinPartitions("list").mapInArrow(
        _encode(tokenizer.to_str()), "chunk bigint, list int, n int, n_ids int, lengths binary, ids binary"
    )
    numbered = words.mapInArrow(
        _numbered_documents(lists), f"chunk bigint, doc_ids array<{kind}>, counts array<bigint>, numbers binary, n_words bigint, lists binary"
    )
    return numbered.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        _joined_with(add, T.StructType.fromDDL(columns).names if columns else []), ", ".join(filter(None, [f"doc_id {kind}, ids array<int>", columns]))
    )


def piece_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for, by id.

    Byte-level vocabularies write the visible Latin-1 characters as themselves and the other bytes, in order,
    as the characters from 256 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    pieces |= {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    return [pieces.get(i, b"") for i in range(max(pieces, default=-1) + 1)]


def texts_of(tokenizer: Tokenizer):
    """A function from an Arrow batch with column ids to the texts that these stand for."""
    pieces = piece_bytes(tokenizer)

    def texts(batch: pa.RecordBatch) -> list[pa.Array]:
        table = pa.array([*pieces, b""], pa.large_binary())
        ids = batch.column("ids")
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        found = table.take(pa.array(np.where((flat >= 0) & (flat < len(pieces)), flat, len(pieces))))
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        at = np.frombuffer(found.buffers()[1], np.int64)[ends].tolist() if len(found) else [0] * len(ends)
        data = found.buffers()[2] if at[-1] else pa.py_buffer(b"")
        return [pa.array([data[a:b].to_pybytes().decode(errors="replace") for a, b in zip(at, at[1:])], pa.string())]

    return texts


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` with column text: what its ids stand for, special pieces included.

    Every id is joined with the table of pieces, which is as large as the vocabulary and so fits in each
    task. Ids without a piece add nothing. Bytes that are not valid UTF-8 become U+FFFD; no ids or NULL
    give an empty text.
    """
    return annotated(encoded, texts_of(tokenizer), "text string")

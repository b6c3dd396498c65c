"""Byte-level BPE encoding in which the corpus's distinct words are encoded once each, and decoding by a token table."""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from barflow.llm.word_blocks import DOCUMENTS, SPACED_WORD, by_block, squeeze, unsqueeze, word_blocks, words_of

# How the published vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


@functools.lru_cache(maxsize=2)
def encoding(content: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})


def encode(docs: DataFrame, key: str, text: str, ranks: str) -> DataFrame:
    """Return ``key`` and ``ids`` (array of int) for every document.

    ``ranks`` is the content of a rank file. Words are taken with the white
    space before them, which never shares a token with the word before. A null
    or empty text has no ids. Null and repeated keys keep their own rows; keys are whole numbers. The
    documents are read twice and must come in the same order and parts; else the job fails.
    """

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        encoder = encoding(ranks)
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                found = []
                for word in words_of(row):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = encoder.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                    found.append(ids)
                row["sizes"] = squeeze(np.fromiter(map(len, found), np.int64, len(found)))
                row["words"] = squeeze(np.array([n for ids in found for n in ids], np.uint32))
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, batch.schema)

    def put_together(documents: dict, words: Iterator[dict]) -> pa.RecordBatch:
        numbers, sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        missing = documents["check"]
        for row in words:
            missing -= row["check"]
            numbers.append(unsqueeze(row["numbers"]))
            sizes.append(unsqueeze(row["sizes"]))
            ids.append(unsqueeze(row["words"]))
        if missing or documents["part"] != DOCUMENTS:
            raise RuntimeError("the documents were read differently the second time; store them as a table, and run again if executors came or left")
        joined = np.concatenate(ids).astype(np.int32)
        listed, number = np.concatenate(sizes).astype(np.int64), np.concatenate(numbers).astype(np.int64)
        size, start = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        size[number], start[number] = listed, np.cumsum(listed) - listed
        text = unsqueeze(documents["numbers"])
        ends = np.cumsum(size[text])
        at = np.repeat(start[text] - ends + size[text], size[text]) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(unsqueeze(documents["sizes"]).astype(np.int64))])]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(joined[at]))
        return pa.RecordBatch.from_arrays([pa.array(documents["keys"], pa.int64()), lists], [key, "ids"])

    # Reading the texts twice costs less than sending the positions of all words through both exchanges.
    words = word_blocks(docs, key, text, SPACED_WORD.findall, only="words")
    documents = word_blocks(docs, key, text, SPACED_WORD.findall, only="documents")
    encoded = words.repartition("part").mapInArrow(encode_words, words.schema)
    return by_block(documents.union(encoded), put_together, f"`{key}` bigint, ids array<int>")


def token_bytes(ids: np.ndarray, starts: np.ndarray, joined: np.ndarray) -> bytes:
    """The bytes of a run of tokens."""
    size = starts[ids + 1] - starts[ids]
    ends = np.cumsum(size)
    at = np.repeat(starts[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    return joined[at].tobytes()


def decode(encoded: DataFrame, key: str, ranks: str) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids) and ``decoded`` (the text's bytes).

    Null ids count as none.
    """
    table = read_ranks(ranks)
    by_id = [b""] * (max(table.values(), default=-1) + 1)
    for token, number in table.items():
        by_id[number] = token
    joined, starts = np.frombuffer(b"".join(by_id), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in by_id])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = value.values.to_numpy() if value.is_valid else np.zeros(0, np.int32)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), token_bytes(ids, starts, joined)))
            columns = zip(*rows) if rows else ([], [], [])
            kinds = [pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], [key, "n_tokens", "ids_sha256", "decoded"])

    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` bigint, n_tokens bigint, ids_sha256 string, decoded binary")

"""Token ids of whole texts under a byte-level BPE vocabulary, and back.

Copied texts and passages are cut at the same places, since a rolling hash of the text itself chooses the cuts. A
stretch between two cuts that occurs more than once in the corpus is encoded once, and its ids go to every text that
holds it. The tokens around a cut may differ from those of the uncut text, so each join is encoded anew: from the last
word start before it to the first one after it, or over further stretches until there is one. What follows a word start
is tokenised alike whatever stands before it, so the ids equal those of the whole text exactly.

A text that shares nothing is encoded where it is read and never leaves its task. Which stretches are shared is told by
a bit field of fixed size; at worst a wrong hit sends a text along the longer way, with the same result.

Null and empty texts have no tokens. An empty table gives an empty result. Repeated rows each give a row, rows without
an id too. Only the id and text columns are read, whatever others are called.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm.tables import id_and_text, saved, sources

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 32
CUT_BITS = 10
LEAST_STRETCH = 256
FILTER_BITS = 26
PORTION = 1 << 20


class Vocabulary:
    """Encoder, decoder and word starts of a byte-level BPE file of the tokenizers library.

    tiktoken does the encoding. It gives the same ids as long as merges are listed in the order of their ids, which is
    checked. Texts that its pattern search gives up on, such as a million spaces, go to the tokenizers library.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = (spec["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and merged == sorted(merged)
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
                 and not any(c.isspace() for text in added for c in text))
        if not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self._path, self._exact = path, None
        self._coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._bytes = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, i in [*ranks.items(), *((text.encode(), i) for text, i in added.items())]:
            self._bytes[i] = token
        self._opens = np.array([t[:1] in (b" ", b"\n") for t in self._bytes])
        self._closes = np.array([_ends_in_word(t) for t in self._bytes])

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._coder.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:
            if self._exact is None:
                from tokenizers import Tokenizer
                self._exact = Tokenizer.from_file(self._path)
                self._exact.no_truncation()
                self._exact.no_padding()
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self._bytes[i] for i in ids.tolist()]).decode("utf-8", errors="replace")

    def word_starts(self, ids: np.ndarray) -> np.ndarray:
        """Positions of tokens that open with a space or line break right after a word or sign."""
        return 1 + np.flatnonzero(self._opens[ids[1:]] & self._closes[ids[:-1]])


def _ends_in_word(token: bytes) -> bool:
    if token and token[-1] < 128:
        return 32 < token[-1] < 127
    try:
        return token.decode()[-1:].isalpha()
    except UnicodeDecodeError:
        return False


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of ``path``, read once for each Python worker."""
    return Vocabulary(path)


def join_stretches(words: Vocabulary, stretches: list[np.ndarray]) -> np.ndarray:
    """The ids of a text from the ids of its consecutive stretches."""
    done: list[np.ndarray] = []
    tail = np.empty(0, dtype=np.int32)
    for ids in stretches:
        if len(tail):
            starts = words.word_starts(ids)
            end = int(starts[0]) if len(starts) else len(ids)
            anew = words.encode(words.decode(np.concatenate([tail, ids[:end]])))
            ids = np.concatenate([anew, ids[end:]])
        starts = words.word_starts(ids)
        last = int(starts[-1]) if len(starts) else 0
        done.append(ids[:last])
        tail = ids[last:]
    return np.concatenate([*done, tail])


_MIX = np.random.default_rng(7).integers(1, 1 << 32, 256, dtype=np.uint32)


def cuts(data: np.ndarray) -> np.ndarray:
    """Places of UTF-8 ``data`` where the hash of the ``WINDOW`` bytes before them has ``CUT_BITS`` leading zeros."""
    if len(data) <= WINDOW:
        return np.empty(0, dtype=np.int64)
    ones = np.cumsum(_MIX[data], dtype=np.uint32)
    twos = np.cumsum(ones, dtype=np.uint32)
    # Each byte of the window weighs as much as its place in it, so that the hash tells orders apart.
    sums = twos[WINDOW:] - twos[:-WINDOW] - np.uint32(WINDOW) * ones[:-WINDOW]
    hit = (sums * np.uint32(2654435769)) >> np.uint32(32 - CUT_BITS) == 0
    places = WINDOW + 1 + np.flatnonzero(hit)
    places = places[places < len(data)]
    return places[(data[places] & 0xC0) != 0x80]


def stretches_of(text: bytes, found: np.ndarray) -> list[bytes]:
    """``text`` cut at ``found``, leaving out cuts that come less than ``LEAST_STRETCH`` bytes after the one before."""
    out, start = [], 0
    while True:
        i = int(np.searchsorted(found, start + LEAST_STRETCH))
        if i == len(found):
            return [*out, text[start:]]
        out.append(text[start:int(found[i])])
        start = int(found[i])


def cut_texts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Row number and stretches of each non-empty text."""
    for row, text in enumerate(texts):
        value = text.as_py()
        if value:
            data = value.encode()
            yield row, stretches_of(data, cuts(np.frombuffer(data, dtype=np.uint8)))


def _key(stretch: bytes) -> bytes:
    return blake2b(stretch, digest_size=16).digest()


def _bit(key: bytes) -> int:
    return int.from_bytes(key[:8], "little") & ((1 << FILTER_BITS) - 1)


def shared_stretches(texts: DataFrame) -> np.ndarray:
    """A bit field of ``2 ** FILTER_BITS`` bits in which every stretch that occurs more than once has its bit set."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int.from_bytes(_key(s)[:8], "little", signed=True) for _, parts in cut_texts(batch.column(0)) for s in parts]
            yield pa.RecordBatch.from_pydict({"key": pa.array(found, pa.int64())})

    repeated = texts.select("text").mapInArrow(keys, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # The bitmap functions number bits from one.
    bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    fields = (repeated.groupBy(F.bitmap_bucket_number(bit).alias("at"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in fields:
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        out[(row["at"] - 1) * len(part):row["at"] * len(part)] = part
    return out


def _runs(parts: list[bytes], field: np.ndarray) -> list[tuple[bytes | None, bytes]]:
    """(key, stretch) of each shared stretch; unshared neighbours are put together and have no key."""
    out: list[tuple[bytes | None, bytes]] = []
    for part in parts:
        key = _key(part)
        bit = _bit(key)
        if field[bit >> 3] >> (bit & 7) & 1:
            out.append((key, part))
        elif out and out[-1][0] is None:
            out[-1] = (None, out[-1][1] + part)
        else:
            out.append((None, part))
    return out


def _shares(runs: list[tuple[bytes | None, bytes]]) -> bool:
    return any(key is not None for key, _ in runs)


def _with_ids(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
    return pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "ids"])


def encoded(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids (array of int) of every text. ``vocabulary_file`` must lie at that path on every machine."""
    texts = id_and_text(docs, id_col, text_col)
    spark = docs.sparkSession
    field = spark.sparkContext.broadcast(shared_stretches(texts))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch in batches:
            apart = {row for row, parts in cut_texts(batch.column("text")) if _shares(_runs(parts, field.value))}
            rows, ids, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                if row in apart:
                    continue
                rows.append(row)
                ids.append(words.encode(text.as_py() or ""))
                size += len(ids[-1])
                if size > PORTION:
                    yield _with_ids(batch.column("doc_id").take(pa.array(rows)), ids)
                    rows, ids, size = [], [], 0
            yield _with_ids(batch.column("doc_id").take(pa.array(rows, pa.int64())), ids)

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, rows = uuid.uuid4().bytes, []
            for row, parts in cut_texts(batch.column("text")):
                runs = _runs(parts, field.value)
                if _shares(runs):
                    rows += [(row, at, key, run.decode()) for at, (key, run) in enumerate(runs)]
            at = pa.array([r[0] for r in rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), pa.array([name] * len(rows), pa.binary()), at,
                 *(pa.array([r[i] for r in rows], t) for i, t in ((1, pa.int32()), (2, pa.binary()), (3, pa.string())))],
                ["doc_id", "batch", "row", "at", "key", "text"])

    parts = saved(texts.mapInArrow(in_parts, f"doc_id {id_type}, batch binary, row int, at int, key binary, text string"), "stretches")

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch in batches:
            ids = [words.encode(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])

    shared = parts.where("key is not null")
    codes = shared.groupBy("key").agg(F.first("text").alias("text")).mapInArrow(once, "key binary, ids binary")
    place = ["doc_id", "batch", "row", "at"]
    pieces = (shared.select(*place, "key").join(codes, "key").select(*place, "ids", F.lit(None).cast("string").alias("text"))
              .unionByName(parts.where("key is null").select(*place, F.lit(None).cast("binary").alias("ids"), "text")))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        now, doc, held, kind = None, None, [], None
        for batch in batches:
            docs_done, ids_done = [], []
            kind = batch.column("doc_id").type
            texts_of_run = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "batch", "row", "ids", "text")))
            for doc_id, name, row, ids, text in texts_of_run:
                if (name, row) != now:
                    if held:
                        docs_done.append(doc)
                        ids_done.append(join_stretches(words, held))
                    now, doc, held = (name, row), doc_id, []
                held.append(np.frombuffer(ids, dtype=np.int32) if text is None else words.encode(text))
            yield _with_ids(pa.array(docs_done, kind), ids_done)
        if held:
            yield _with_ids(pa.array([doc], kind), [join_stretches(words, held)])

    schema = f"doc_id {id_type}, ids array<int>"
    whole = pieces.repartition("batch", "row").sortWithinPartitions("batch", "row", "at").mapInArrow(joined, schema)
    return texts.mapInArrow(alone, schema).unionByName(whole)


def decoded(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the text that the ids stand for, special tokens included."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch in batches:
            ids = batch.column("ids")
            found = [words.decode(i.values.to_numpy()) if i.is_valid else "" for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(found, pa.string())], ["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(texts, f"doc_id {kind}, ids array<int>, text string")


def token_digests(spark: SparkSession, sf_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text that they decode to.

    Without ``vocabulary_file``, ``byte_bpe_50k.json`` in the folder of the environment variable TOKENIZER_DIR is taken.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = decoded(encoded(spark.read.parquet(sources(sf_dir, "documents")), path), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))

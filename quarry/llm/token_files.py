"""Token-id files: canonical length-limited Huffman coding from counts over the whole corpus.

A file table holds blocks of whole documents in ascending document id order. Each block can be
decoded alone, and has the bit offset of every 256th id, so that one table lookup for each id
decodes all its stretches side by side. The code lengths are in the folder's ``codes`` table;
nothing else is needed to read the files back.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import rolling, tables
from quarry.session import scratch_dir

LONGEST_CODE = 16
STRETCH = 256
_BLOCK_IDS = 1 << 18
_BLOCKS = "shard int, block int, doc_ids array<long>, sizes array<long>, bits binary, marks array<long>"
_CUTS = np.zeros(256, bool)
_CUTS[[0x20, 0x0A]] = True
# Between an ASCII letter and one of these marks there is always a token bound.
_LETTERS, _MARKS = np.zeros((2, 256), bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARKS[list(b",.;:!?")] = True
_BETWEEN = "|"


class _Encoder:
    """Token ids of many texts. Texts are cut where no token can span: at spaces and line ends, and
    before punctuation. Each distinct piece is encoded once, if it came early enough to stay known."""

    def __init__(self, vocabulary: str, id_bytes: int = 4, cached: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.cached, self.known = Tokenizer.from_str(vocabulary), cached, {}
        self.kind = np.dtype(f"<u{id_bytes}")
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.marks, self.word_ends = np.zeros((2, max(tokens.values(), default=0) + 1), bool)
        between = self.encoded([_BETWEEN])[0]
        self.marks[between] = len(between) == 1
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.word_ends[[i for token, i in tokens.items() if token.endswith(suffix)]] = True

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.kind) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def together(self, pieces: list[str], joint: str, bounds: np.ndarray, own: int) -> tuple[dict[str, bytes], list[str]]:
        """Encode a thousand pieces as one text, as a call for each costs more than its ids do.

        ``bounds`` tells which ids end a piece; they are its ``own`` last one (1) or a mark (0). Groups
        in which their number is another than that of the pieces are returned undone.
        """
        found, undone = {}, []
        groups = [pieces[i : i + 1000] for i in range(0, len(pieces), 1000)]
        for group, ids in zip(groups, self.encoded([joint.join([*group, ""]) for group in groups])):
            ends = np.flatnonzero(bounds[ids])
            if len(ends) != len(group):
                undone += group
                continue
            text, width = ids.tobytes(), self.kind.itemsize
            starts = [0, *((ends[:-1] + 1) * width).tolist()]
            found.update((x, text[a:b]) for x, a, b in zip(group, starts, ((ends + own) * width).tolist()))
        return found, undone

    def learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of new pieces. Pieces of letters alone are one word each, so the ids that end words
        divide them; others get a mark between them."""
        words = [x for x in pieces if x.isalpha()]
        others = [x for x in pieces if not x.isalpha()]
        found, undone = self.together(words, "\n", self.word_ends, 1)
        others += undone
        plain = [x for x in others if _BETWEEN not in x]
        marked, undone = self.together(plain, f" {_BETWEEN} ", self.marks, 0)
        alone = undone + [x for x in others if _BETWEEN in x]
        return found | marked | dict(zip(alone, (x.tobytes() for x in self.encoded(alone))))

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each row's bounds among them."""
        breaks = np.flatnonzero(_LETTERS[data[:-1]] & _MARKS[data[1:]]) + 1
        start, stop, _ = rolling.words(data, np.union1d(bounds, breaks), _CUTS)
        rows = np.searchsorted(start, bounds)
        if not len(start):
            return np.zeros(0, self.kind), np.zeros(len(bounds), np.int64)
        ends = np.concatenate([[0], np.cumsum(stop - start)]).astype(np.int32)
        text = data[~_CUTS[data]].tobytes()
        pieces = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(text)).dictionary_encode()
        # no piece holds a line end, and one long string is much faster to take over than many
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(pieces.dictionary)], pa.int32()), pieces.dictionary), "\n")
        distinct = joined[0].as_py().split("\n")
        known = self.known
        learned = self.learn([x for x in distinct if x not in known])
        if len(known) + len(learned) <= self.cached:
            known.update(learned)
        found = [known.get(x) or learned.get(x, b"") for x in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        flat, first = np.frombuffer(b"".join(found), self.kind), np.cumsum(sizes) - sizes
        which = pieces.indices.to_numpy()
        count = sizes[which]
        ends = np.concatenate([[0], np.cumsum(count)])
        return flat[np.repeat(first[which] - ends[:-1], count) + np.arange(ends[-1])], ends[rows]


def id_bytes(tokenizer_file: str, end_id: int) -> int:
    """How many bytes hold any id of a vocabulary: 2 or 4."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).values()
    return 2 if max(end_id, *ids) < 1 << 16 else 4


def encode(docs: DataFrame, tokenizer_file: str, end_id: int, width: int = 4) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned numbers of ``width`` bytes, ``end_id`` last) of
    each row. The width must hold all ids; see ``id_bytes``.

    A null text is empty and has the end id alone. The tokenizer file is read by the driver and
    sent with the tasks; its texts must split at white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(vocabulary.value, width)
        end = np.array(end_id, encoder.kind).tobytes()
        for batch in batches:
            for first, stop, data, bounds in rolling.slices(batch.column("text"), 4 << 20):
                ids, rows = encoder.ids(data, bounds)
                ids = ids.tobytes()
                texts = [ids[width * a : width * b] + end for a, b in zip(rows[:-1], rows[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first), pa.array(texts, pa.binary())], ["doc_id", "ids"]
                )

    return tables.identified_texts(docs).mapInArrow(run, "doc_id long, ids binary")


def _count(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for text in (b"".join(batch.column("ids").slice(i, 1000).to_pylist()) for i in range(0, batch.num_rows, 1000)):
                part = np.bincount(np.frombuffer(text, f"<u{width}"), minlength=len(total))
                part[: len(total)] += total
                total = part
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(total[ids])], ["id", "n"])

    return run


def longest_code(n: int) -> int:
    """The limit for codes of ``n`` ids: ``LONGEST_CODE``, or more where these don't have enough."""
    return max(LONGEST_CODE, (max(n, 1) - 1).bit_length() + 1)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge).

    In each round the cheapest packages pair up and merge with the single symbols; a symbol's
    length is how often it is in the 2n - 2 cheapest packages of the last round.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes over {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    level, merged = weights, []
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        place = np.argsort(both, kind="stable")
        merged.append(place < n)
        level = both[place]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(merged):
        singles = int(single[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    lengths[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Codes in order of length, then of id; every code as its first ``longest`` bits, left-aligned."""
    order = np.argsort(lengths, kind="stable")
    steps = np.left_shift(1, longest - lengths[order])
    codes = np.empty(len(lengths), np.int64)
    codes[order] = np.cumsum(steps) - steps
    return codes


def pack(lengths: np.ndarray, codes: np.ndarray, longest: int = LONGEST_CODE) -> tuple[bytes, np.ndarray]:
    """The codes of a sequence as one bit string, and the bit offset of each stretch."""
    ends = np.cumsum(lengths)
    at = ends - lengths
    reach = (longest + 14) // 8  # bytes that a code can touch
    value = codes << (8 * reach - longest - (at & 7))
    byte, size = at >> 3, (int(ends[-1]) >> 3 if len(ends) else 0) + reach + 1
    out = np.zeros(size)
    for i in range(reach):  # codes share no bit, so that sums are unions
        out += np.bincount(byte + i, (value >> (8 * (reach - 1 - i))) & 0xFF, size)
    return out.astype(np.uint8).tobytes(), at[::STRETCH]


def unpack(bits: bytes, marks: np.ndarray, n: int, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``n`` places in the table of codes that a bit string holds. ``symbols`` and ``sizes`` have
    an entry for every way in which the next bits can go on, up to the longest code."""
    longest = len(symbols).bit_length() - 1
    reach = (longest + 14) // 8
    data = np.frombuffer(bits, np.uint8).astype(np.int64)
    out = np.zeros((STRETCH, len(marks)), np.int64)
    at = marks.copy()
    for i in range(STRETCH):
        live = len(marks) if i < (n - 1) % STRETCH + 1 else len(marks) - 1
        at = at[:live]
        byte = at >> 3
        window = data[byte]
        for k in range(1, reach):
            window = window << 8 | data[byte + k]
        head = (window >> (8 * reach - longest - (at & 7))) & ((1 << longest) - 1)
        out[i, :live] = symbols[head]
        at = at + sizes[head]
    return out.T.ravel()[:n]


def write_files(tokens: DataFrame, path: str, width: int = 4) -> None:
    """Write the ids of ``encode``, of ``width`` bytes each, to a new folder ``path``: tables ``codes``
    and ``blocks``. Codes are as long as the number of distinct ids asks for, 16 bits at first.

    Documents are in ascending id order (ids that are null first, equal ids by their tokens).
    """
    spark = tokens.sparkSession
    counts = tokens.mapInArrow(_count(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    ids, n = counts["id"].to_numpy(), counts["n"].to_numpy()
    longest = longest_code(len(ids))
    lengths = code_lengths(n, longest)
    codes = canonical_codes(lengths, longest)
    spark.createDataFrame(pa.table({"id": ids, "bits": lengths})).coalesce(1).write.parquet(f"{path}/codes")
    size_of, code_of = np.zeros((2, int(ids[-1]) + 1 if len(ids) else 1), np.int64)
    size_of[ids], code_of[ids] = lengths, codes
    book = spark.sparkContext.broadcast((size_of, code_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_of, code_of = book.value
        shard, block = TaskContext.get().partitionId(), 0
        names = ["shard", "block", "doc_ids", "sizes", "bits", "marks"]
        for batch in batches:
            for first, stop, data, bounds in rolling.slices(batch.column("ids"), width * _BLOCK_IDS):
                found = np.frombuffer(data.tobytes(), f"<u{width}")
                bits, marks = pack(size_of[found], code_of[found], longest)
                row = [shard, block, batch.column("doc_id").slice(first, stop - first), np.diff(bounds) // width, bits, marks]
                block += 1
                kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.to_pylist() if isinstance(x, pa.Array) else x], kind) for x, kind in zip(row, kinds)], names
                )

    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = tokens.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(f"{path}/blocks")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files of ``write_files``: ``shard``, ``block``, ``place`` (row in the block),
    ``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers)."""
    codes = spark.read.parquet(f"{path}/codes").orderBy("id").toArrow()
    ids, lengths = codes["id"].to_numpy(), codes["bits"].to_numpy()
    order = np.argsort(lengths, kind="stable")
    longest = max(LONGEST_CODE, int(lengths.max(initial=1)))
    symbols = np.zeros(1 << longest, np.uint32)
    sizes = np.ones(1 << longest, np.int64)
    width = np.left_shift(1, longest - lengths[order])
    filled = int(width.sum())
    symbols[:filled], sizes[:filled] = np.repeat(ids[order], width), np.repeat(lengths[order], width)
    book = spark.sparkContext.broadcast((symbols, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, sizes = book.value
        for batch in batches:
            for i in range(batch.num_rows):
                shard, block, doc_ids, n, bits, marks = (column[i] for column in batch.columns)
                ends = np.concatenate([[0], np.cumsum(n.values.to_numpy())])
                found = unpack(bits.as_py(), marks.values.to_numpy(), int(ends[-1]), symbols, sizes).astype(np.uint32).tobytes()
                rows = len(ends) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(rows, shard.as_py(), np.int32)),
                        pa.array(np.full(rows, block.as_py(), np.int32)),
                        pa.array(np.arange(rows, dtype=np.int32)),
                        doc_ids.values,
                        pa.array([found[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    ],
                    ["shard", "block", "place", "doc_id", "ids"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    return blocks.mapInArrow(run, "shard int, block int, place int, doc_id long, ids binary")


def with_starts(spark: SparkSession, path: str, decoded: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before, to rows of ``read_files``.

    Only block sizes are summed in order: within each shard, then over one row for each shard.
    """
    blocks = spark.read.parquet(f"{path}/blocks").select(
        "shard", "block", "sizes", F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("n")
    )
    before = lambda *keys: Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before("shard")), F.lit(0)).alias("of_shard"))
    in_shard = before("block").partitionBy("shard")
    starts = (
        blocks.withColumn("of_block", F.coalesce(F.sum("n").over(in_shard), F.lit(0)))
        .join(shards, "shard")
        .select("shard", "block", (F.col("of_shard") + F.col("of_block")).alias("first"), F.posexplode("sizes").alias("place", "size"))
    )
    in_block = before("place").partitionBy("shard", "block")
    starts = starts.withColumn("start", F.col("first") + F.coalesce(F.sum("size").over(in_block), F.lit(0)))
    return decoded.join(starts.drop("first", "size"), ["shard", "block", "place"])


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into Huffman-coded token files, read them back, and report where each
    document's ids start, how many there are, and their CRC-32."""
    docs = tables.read(spark, data_dir, "documents")
    path = scratch_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    width = id_bytes(vocabulary, end_id=2)
    write_files(tables.stored(encode(docs, vocabulary, end_id=2, width=width), "token-ids"), path, width)
    # digests, not the ids themselves, meet the starts
    digests = read_files(spark, path).select(
        "shard", "block", "place", "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return with_starts(spark, path, digests).select("doc_id", "start", "n_tokens", "ids_crc32")

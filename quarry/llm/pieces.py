"""SentencePiece encoding and decoding by a streaming Viterbi search.

For every prefix of a text there is one last piece with which the model's merges end. The search
keeps these pieces as backpointers, for a window as long as the longest piece, since no later piece
can start before it. As soon as all places in the window trace back to one boundary, the ids before
it are final and leave memory, so a text of any length needs a bounded window.

For a merge model (BPE) a piece may follow another only if merging the two texts together gives
exactly these two pieces; chains of such pairs are the merge order's own result, so the ids equal
the library's. For a unigram model the path with the highest sum of scores survives.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables

SPACE = "▁"
# No piece holds a space after another character, or a line end: texts fall apart there.
_PARTS = re.compile(f"\n|{SPACE}*[^\n{SPACE}]+|{SPACE}+")


class Pieces:
    """The pieces of a SentencePiece model file and the search over them."""

    def __init__(self, model: bytes, cached: int = 300_000):
        from sentencepiece import sentencepiece_model_pb2 as messages

        proto = messages.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite texts can't restore them")
        self.merges = proto.trainer_spec.model_type == messages.TrainerSpec.BPE
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.text = [p.piece for p in proto.pieces]
        self.score = [p.score for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        if len(self.bytes) < 256:
            raise ValueError("a model without byte pieces can't restore every text")
        self.longest = max(map(len, self.ids))
        self.cuts = all(SPACE not in p.lstrip(SPACE) and "\n" not in p for p in self.ids)
        inner = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha()}
        self.marks = frozenset(",.;:!?") - inner  # no piece has them right after a letter
        self.cost = {p: -self.score[i] for p, i in self.ids.items()}
        self.letters = frozenset(p for p in self.ids if len(p) == 1)
        self.cached, self.known, self.pairs, self.edges = cached, {}, {}, {}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text; decoding does without."""
        finder = ahocorasick.Automaton()
        for p in self.ids:
            finder.add_word(p, (len(p), p))
        finder.make_automaton()
        return finder

    def _merged(self, parts: list[str]) -> tuple[list[str], list[tuple[float, int, str]]]:
        """What merging leaves of ``parts``, and each merge: its cost, its place and the text it made."""
        steps = []
        while True:
            joins = [(self.cost[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.cost]
            if not joins:
                return parts, steps
            cost, i = min(joins)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
            steps.append((cost, i, parts[i]))

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the first and at the last place of a piece while it is merged from its
        characters, each with the cost of the merge that ends it. None if the piece is not merged in
        order of cost."""
        if piece not in self.edges:
            parts, steps = self._merged(list(piece))
            costs = [cost for cost, _, _ in steps]
            left, right, size = [(piece[0], math.inf)], [(piece[-1], math.inf)], len(piece)
            for cost, i, text in steps:
                size -= 1
                for side, touched in ((left, i == 0), (right, i == size - 1)):
                    if touched:
                        side[-1] = (side[-1][0], cost)
                        side.append((text, math.inf))
            self.edges[piece] = (left, right) if len(parts) == 1 and costs == sorted(costs) else None
        return self.edges[piece]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives these two again."""
        if len(self.pairs) > self.cached:
            self.pairs.clear()
        a, b = self._edges(left), self._edges(right)
        apart = self._stay_apart(a[1], b[0]) if a and b else self._merged(list(left + right))[0] == [left, right]
        self.pairs[left, right] = apart
        return apart

    def _stay_apart(self, left: list[tuple[str, float]], right: list[tuple[str, float]]) -> bool:
        """Whether no merge across the border of two pieces is ever cheaper than the next one within
        them. Of equal merges the leftmost comes first."""
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            across = self.cost.get(x + y, math.inf)
            if across < x_ends and across <= y_ends and across < math.inf:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> Iterator[str]:
        """The pieces of a text; a character that is no piece comes alone."""
        done = 0
        if not self.letters.issuperset(text):
            for place, letter in enumerate(text):
                if letter not in self.letters:
                    yield from self._path(text[done:place])
                    yield letter
                    done = place + 1
        yield from self._path(text[done:] if done else text)

    def _path(self, text: str) -> Iterator[str]:
        """The pieces of a text whose characters are all pieces."""
        last = {0: ""}  # by place: the last piece before it
        total, done, due = {0: 0.0}, 0, 4 * self.longest
        pairs, merges, cost = self.pairs, self.merges, self.cost
        for place, (size, piece) in self.finder.iter(text):
            if place >= due:
                # trace the live places back until they meet, always moving the last one
                live = {p for p in last if p > place - self.longest}
                while len(live) > 1:
                    p = max(live)
                    live.remove(p)
                    live.add(max(p - len(last[p]), done))
                meet = live.pop()
                yield from self._back(last, meet, done)
                # the piece before the boundary stays, as the next one has to fit it
                done, due = meet, place + 4 * self.longest
                last = {p: x for p, x in last.items() if p >= done}
                total = {p: x for p, x in total.items() if p >= done}
            end = place + 1
            if merges:
                if end not in last:
                    before = last.get(end - size)
                    if before is not None:
                        fits = not before or pairs.get((before, piece))
                        if fits or fits is None and self._fits(before, piece):
                            last[end] = piece
            elif end - size in total:
                value = total[end - size] - cost[piece]
                if end not in total or value > total[end]:
                    total[end], last[end] = value, piece
        yield from self._back(last, len(text), done)

    @staticmethod
    def _back(last: dict[int, str], place: int, done: int) -> list[str]:
        """The pieces between two places, found from the later one."""
        found = []
        while place > done:
            found.append(last[place])
            place -= len(last[place])
        return found[::-1]

    def _of(self, part: str) -> list[int]:
        out = []
        for piece in self.search(part):
            out += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return out

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text, out, known = self.prefix + text.replace(" ", SPACE), [], self.known
        for part in _PARTS.findall(text) if self.cuts else [text]:
            mark = self.cuts and part[-1] in self.marks and part[-2:-1].isalpha()
            for text in (part[:-1], part[-1]) if mark else (part,):
                ids = known.get(text)
                if ids is None:
                    ids = self._of(text)
                    if len(text) < 64:
                        if len(known) > self.cached:
                            known.clear()
                        known[text] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that form no character become U+FFFD."""
        if not ids:
            return ""
        byte_of, text = self.byte_of, self.text
        if byte_of.keys().isdisjoint(ids):
            out = "".join([text[i] for i in ids])
        else:
            out = b"".join([bytes([byte_of[i]]) if i in byte_of else text[i].encode() for i in ids]).decode(errors="replace")
        return out.replace(SPACE, " ")[len(self.prefix) :]


def _by_rows(model_file: str, kind: str, work: Callable[[Pieces, pa.Array], pa.Array]) -> Callable[[Column], Column]:
    """A column function that applies ``work`` to a few rows at a time. The driver reads the model
    file and sends it with the tasks; of each row only the given column goes to Python. Each task
    has its own ``Pieces``, so that a worker waiting for its next task holds no cached texts."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf(kind)
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(model)
        for column in columns:
            for i in range(0, len(column), 200):
                yield work(pieces, column.slice(i, 200))
            del column
            pa.default_memory_pool().release_unused()  # Arrow would keep a whole batch's memory

    return run.asNondeterministic()  # else Spark may encode once for the ids and again for decoding


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every whole text.

    Returns one row per input row: ``row`` (the input row, with any extra columns) and ``ids``. A
    null or empty text has no ids.
    """

    def work(pieces: Pieces, texts: pa.Array) -> pa.Array:
        return pa.array([pieces.encode(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return docs.select(row, _by_rows(model_file, "array<int>", work)("text").alias("ids"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to rows of ``encode``."""

    def work(pieces: Pieces, ids: pa.Array) -> pa.Array:
        return pa.array([pieces.decode(x) for x in ids.to_pylist()], pa.string())

    return encoded.select("row", "ids", _by_rows(model_file, "string", work)("ids").alias("decoded"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text exactly."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = decode(encode(docs, model), model)
    restored = F.col("decoded") == F.coalesce("row.text", F.lit(""))
    return found.select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", restored.alias("restored"))

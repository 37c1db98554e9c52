"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page becomes a sequence of blocks: runs of text that no block-level tag interrupts. Each block has
features from its ancestors (tag names, and words of their classes and ids) and from its text. The
field scores both labels for each block and each pair of neighbouring labels; Viterbi decoding finds
the best labelling of the whole page. Training pages are made from layouts in ``labelled_pages``.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub"
    " sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("script style noscript template svg iframe object textarea select".split())
# Elements that an opening tag ends if it stands right in them, as authors leave out closing tags.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# A comment, a declaration, a whole tag without another < in it, or the beginning of any other tag.
_OPEN = re.compile(
    r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>\"'<]*+)(?=[\s/>])((?:[^>\"'<]++|\"[^\"<]*+\"|'[^'<]*+')*+)>|</?[a-zA-Z]"
)
_NAME_END, _EDGE = re.compile(r"[\s/>]"), re.compile(r"[>\"']")
# Elements nested deeper than this stand beside the one they are in, as in browsers.
_DEEPEST = 100
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    path: tuple[str, ...]  # of the ancestors: tag and words of its names, outermost first
    text: str
    linked: int  # characters inside links


class _Tags:
    """Where tags end. Whatever was found out about a place is kept, so that a page full of tags that
    are never closed takes no longer than others."""

    def __init__(self, page: str):
        self.page, self.next, self.after_quote = page, {_NAME_END: -1, _EDGE: -1}, {}

    def first(self, what: re.Pattern, at: int) -> int:
        """The first place from ``at`` on, which never falls, that has one of some characters."""
        if self.next[what] < at:
            found = what.search(self.page, at)
            self.next[what] = found.start() if found else len(self.page)
        return self.next[what]

    def end(self, at: int) -> int:
        """The place of the next > outside quotes, or the length of the page."""
        page, n, passed = self.page, len(self.page), []
        at = self.first(_EDGE, at)
        while at < n and page[at] != ">":
            if at in self.after_quote:
                at = self.after_quote[at]
                break
            passed.append(at)
            closing = page.find(page[at], at + 1)
            found = _EDGE.search(page, closing + 1) if closing >= 0 else None
            at = found.start() if found else n
        self.after_quote.update(dict.fromkeys(passed, at))
        return at


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page, in order, with references decoded and white space collapsed.

    Tags without an end are text, and a comment without one takes up the rest of the page.
    """
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(path, text, linked))
            parts, linked = [], 0

    n, tags, opened = len(page), _Tags(page), Counter()
    while at < n:
        found, begin = _OPEN.search(page, at), at
        while found and not found[2] and found[0][1] not in "!?":
            named = found.end() - 1
            name_end = tags.first(_NAME_END, named)
            stop = tags.end(name_end)
            if stop < n:
                break
            found = _OPEN.search(page, found.end())  # never closed, so it is text
        text = page[begin : found.start() if found else n]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        if found[0][1] in "!?":
            closing = "-->" if found[0] == "<!--" else ">"
            stop = page.find(closing, found.end())
            at = stop + len(closing) if stop >= 0 else n
            continue
        if found[2]:
            at, (end, name, rest) = found.end(), found.groups()
        else:
            at, end, name, rest = stop + 1, found[0][1] == "/", page[named:name_end], page[name_end:stop]
        name = name.lower()
        if name in _SILENT and not end:
            if not rest.endswith("/"):
                closing = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
                at = (page.find(">", closing.end()) + 1 if closing else 0) or n
            continue
        if name in _INLINE:
            if name == "a":
                links = 0 if end else 1
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        links = 0
        if end:
            while opened[name]:
                last, _ = stack.pop()
                opened[last] -= 1
                if last == name:
                    break
        elif name not in _VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(name, ()) or len(stack) == _DEEPEST):
                opened[stack.pop()[0]] -= 1
            opened[name] += 1
            names = " ".join(" ".join(x) for x in _NAMED.findall(rest)) if rest else ""
            stack.append((name, " ".join([name, *_WORD.findall(names.lower())])))
        path = tuple(x for _, x in stack)
    close()
    return out


def _ancestor_features(path: tuple[str, ...]) -> list[str]:
    out = {f"tag {x.split()[0]}" for x in path} | {f"name {w}" for x in path for w in x.split()[1:]}
    return sorted(out | {f"last {path[-1].split()[0]}" if path else "top"})


def _text_features(block: Block) -> tuple[str, ...]:
    n = len(block.text)
    return (
        f"length {min(int(math.log2(n)), 9) // 2}",
        f"linked {round(2 * min(block.linked / n, 1))}",
        "sentence" if block.text[-1] in ".!?…" else "open end",
        "rights" if "©" in block.text else "no rights",
    )


@dataclass
class Field:
    """Weights of label 1 (main text) over label 0, by feature, and of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def __post_init__(self):
        self.known: dict[object, float] = {}

    def scores(self, page: list[Block]) -> list[float]:
        out, get = [], self.weights.get
        for block in page:
            text = _text_features(block)
            for key in (block.path, text):
                if key not in self.known:
                    if len(self.known) > 100_000:
                        self.known.clear()
                    self.known[key] = sum(get(f, 0.0) for f in (_ancestor_features(key) if key is block.path else key))
            out.append(self.known[block.path] + self.known[text])
        return out

    def decode(self, page: list[Block]) -> list[int]:
        """The best labelling of a page (Viterbi)."""
        (aa, ab), (ba, bb) = self.pairs.tolist()
        other, main, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(page)):
            if i:
                from_other, from_main = (other + ab > main + bb), (main + ba > other + aa)
                back.append((int(from_main), int(not from_other)))
                other, main = max(other + aa, main + ba), max(other + ab, main + bb)
            main += score
        labels = [int(main > other)] if page else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[str, list[int]]], rounds: int = 12, rate: float = 0.3, seed: int = 1) -> Field:
    """Fit a field to pages with a label for each block, by ascent on the log-likelihood."""
    names: dict[str, int] = {}
    data = []
    for page, labels in pages:
        found = blocks(page)
        if len(found) != len(labels):
            raise ValueError("a page needs one label for each block")
        rows = [[names.setdefault(f, len(names)) for f in (*_ancestor_features(b.path), *_text_features(b))] for b in found]
        data.append((rows, np.array(labels)))
    w, pairs, rng = np.zeros(len(names)), np.zeros((2, 2)), random.Random(seed)
    for turn in range(rounds):
        rng.shuffle(data)
        for rows, y in data:
            n = len(rows)
            score = np.zeros((n, 2))
            score[:, 1] = [w[r].sum() for r in rows]
            forward, backward = score.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += np.logaddexp(*(forward[i - 1][:, None] + pairs))
                backward[n - 1 - i] = np.logaddexp(*(pairs + (score[n - i] + backward[n - i])).T)
            total = np.logaddexp(*forward[-1])
            p = np.exp(forward + backward - total)[:, 1]
            step = rate / (1 + turn)
            for r, miss in zip(rows, y - p):
                w[r] += step * miss / len(r)
            if n > 1:
                both = np.exp(forward[:-1, :, None] + pairs + (score[1:] + backward[1:])[:, None] - total).sum(axis=0)
                pairs += step * 0.1 * (np.histogram2d(y[:-1], y[1:], [2, 2], [[0, 1], [0, 1]])[0] - both) / n
        w *= 0.999
    return Field(dict(zip(names, w.tolist())), pairs)


def labelled_pages(count: int = 500, seed: int = 6) -> list[tuple[str, list[int]]]:
    """Made-up pages in common layouts, with 1 for each block of the article and 0 for the rest."""
    rng = random.Random(seed)
    say = lambda most: " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(1, 8))) for _ in range(rng.randint(1, most)))
    sentence = lambda most: say(most).capitalize() + rng.choice([".", ".", ".", "!", "?", ""])
    link = lambda: f'<a href="/{say(1)}">{say(3)}</a>'

    def menu(tag: str) -> tuple[str, list[int]]:
        n = rng.randint(1, 7)
        return f"<{tag}><ul>{''.join(f'<li>{link()}</li>' for _ in range(n))}</ul></{tag.split()[0]}>", [0] * n

    def aside(tag: str) -> tuple[str, list[int]]:
        inner, n = rng.choice([(sentence(30), 1), (f"<p>{sentence(40)}</p><p>{link()}</p>", 2), (f"<h3>{say(4)}</h3><p>{sentence(60)}</p>", 2)])
        return f"<{tag}>{inner}</{tag.split()[0]}>", [0] * n

    outside = ["header", "aside", "footer", "form", "div class=header", "div id=footer"] + [
        f'div class="{x}"'
        for x in (
            "ad ads advert advertisement banner promo sponsored sidebar menu breadcrumb notice cookie cookies consent popup newsletter"
            " subscribe share social related recommended comment comments widget login search copyright"
        ).split()
    ]
    inside = ["ad", "advert", "advertisement", "promo", "share", "related", "newsletter", "comments", "comment", "notice", "sponsored", "sidebar"]

    def article() -> tuple[str, list[int]]:
        parts, labels = [f"<h1>{say(9)}</h1>"], [1]
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.7:
                parts.append(rng.choice(["<p>{}</p>", "<p><b>{}<br>", "<p>{}"]).format(sentence(rng.choice([2, 12, 80, 200]))))
                labels.append(1)
            elif kind < 0.78:
                parts.append(f"<{(t := rng.choice(['h2', 'h3', 'blockquote', 'pre', 'figcaption']))}>{sentence(9)}</{t}>")
                labels.append(1)
            elif kind < 0.86:
                n = rng.randint(1, 4)
                parts.append(f"<ul>{''.join(f'<li>{sentence(12)}</li>' for _ in range(n))}</ul>")
                labels += [1] * n
            elif kind < 0.9:
                parts.append(f"<table><tr><td>{say(3)}</td><td>{say(3)}</td></tr></table>")
                labels += [1, 1]
            else:
                text, more = aside(rng.choice(["aside", "form", *(f'div class="{x}"' for x in inside)]))
                parts.append(text)
                labels += more
        tag = rng.choice(["article", "article", "article", "main", "div class=content", 'div id="main"', 'div class="post article"', "section class=entry"])
        return f"<{tag}>{''.join(parts)}</{tag.split()[0]}>", labels

    out = []
    for _ in range(count):
        pieces = [(f"<head><title>{say(9)}</title></head>", [0]), menu(rng.choice(["nav", "nav", "header", "div class=nav", "div class=menu"]))]
        pieces += [aside(rng.choice(outside)) for _ in range(rng.randint(0, 3))] + [article()]
        pieces += [aside(rng.choice(outside)) for _ in range(rng.randint(0, 3))] + [(f"<footer>&copy; {say(12)}</footer>", [0])]
        out.append((f"<html>{''.join(t for t, _ in pieces)}</html>", [x for _, labels in pieces for x in labels]))
    return out


def extract(pages: DataFrame, model: Field) -> DataFrame:
    """The main text of each whole page: its blocks in page order, joined by line ends.

    ``pages`` needs ``html``. Returns one row per input row: ``row`` (the input row, with any extra
    columns) and ``text``, which is empty for null or empty pages and for pages with no main text.
    """
    shared = pages.sparkSession.sparkContext.broadcast((model.weights, model.pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Field(*shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.column("row").slice(i, 500)
                texts = []
                for page in rows.field("html"):
                    found = blocks(page.as_py() or "")
                    texts.append("\n".join(b.text for b, main in zip(found, model.decode(found)) if main))
                yield pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    found = extract(tables.read(spark, data_dir, "pages"), train(labelled_pages()))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))

"""Main text of web pages: a linear-chain conditional random field over the page's text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sift.llm.common import annotated
from sift.llm.labelled_pages import MARK, labelled_pages

#: Elements that begin and end a block of text; all others stand inside one.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html label legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content, and elements whose content is never text of the page.
EMPTY = frozenset("hr".split())
HIDDEN = "script|style|title|noscript|template|svg|iframe|textarea|select|object|canvas"

#: What stands in a tag after its name. Quotes hide a > only in a value, right after =.
_attributes = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
#: A tag that never ends reaches to the end of the page, so every character is passed over once.
_token = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b{_attributes}(?:>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_attributes})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_names = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: An element that may be left open ends where one of these opens.
_closes = {"p": BLOCKS, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Block:
    text: str
    ancestors: tuple[tuple[str, ...], ...]  # per enclosing block element its tag and the words of its class, id and role
    link_share: float


def blocks(page: str) -> list[Block]:
    """Text between block elements, in page order: references decoded, white space as single spaces."""
    found: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(stack), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0

    at = 0
    for token in _token.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if token[2]:
                open_tags = [s[0] for s in stack]
                if tag in open_tags:
                    del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            else:
                while stack and tag in _closes.get(stack[-1][0], ()):
                    stack.pop()
                if tag not in EMPTY:
                    names = " ".join(filter(None, (x for m in _names.finditer(token[4] or "") for x in m.groups())))
                    stack.append((tag, *re.findall(r"[a-z]+", names.lower())))
    rest = page[at:]
    unfinished = re.search(r"<[a-zA-Z/!]", rest)  # a page may break off inside a tag
    add(rest[: unfinished.start()] if unfinished else rest)
    flush()
    return found


def features(block: Block) -> list[str]:
    """Names of what holds for a block: its ancestors and the look of its text."""
    n = len(block.text.split())
    names = {f"in {word}" for ancestor in block.ancestors for word in ancestor}
    own = block.ancestors[-1][0] if block.ancestors else "none"
    return [
        "any", *sorted(names), f"own {own}", f"words {min(n.bit_length(), 8)}", f"links {round(block.link_share * 3)}",
        f"sentence {block.text[-1] in '.?!'}", f"sign {'©' in block.text}",
    ]


@dataclass
class PageModel:
    """Weights of a two-label chain (1 is main text): per feature and label, and per pair of neighbours."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def scores(self, page: list[Block]) -> np.ndarray:
        return np.array([sum((self.weights[f] for f in features(b) if f in self.weights), np.zeros(2)) for b in page])

    def decode(self, page: list[Block]) -> list[int]:
        """Most likely labels (Viterbi); a tie is not main text."""
        if not page:
            return []
        scores = self.scores(page)
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        labels = [int(best.argmax())]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label and of each pair of neighbouring labels (forward-backward)."""
    n = len(scores)
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    forward[0] = scores[0]
    for i in range(1, n):
        forward[i] = np.logaddexp(forward[i - 1][0] + steps[0], forward[i - 1][1] + steps[1]) + scores[i]
    for i in range(n - 2, -1, -1):
        onward = backward[i + 1] + scores[i + 1]
        backward[i] = np.logaddexp(steps[:, 0] + onward[0], steps[:, 1] + onward[1])
    total = np.logaddexp(*forward[-1])
    pairs = np.exp(forward[:-1, :, None] + steps + (scores[1:] + backward[1:])[:, None, :] - total)
    return np.exp(forward + backward - total), pairs.sum(axis=0)


def train(pages: Iterable[str], rounds: int = 8, rate: float = 0.3, penalty: float = 1e-4) -> PageModel:
    """Maximise the likelihood of labelled pages (``MARK`` before main text) by adaptive gradient steps."""
    rows = []
    for page in pages:
        found = blocks(page)
        labels = np.array([int(MARK in b.text) for b in found])
        for b in found:
            b.text = b.text.replace(MARK, "") or "."
        if found:
            rows.append(([features(b) for b in found], labels))
    names = {name: i for i, name in enumerate(sorted({f for page, _ in rows for b in page for f in b}))}
    weights, sizes = np.zeros((len(names), 2)), np.full((len(names), 2), 1e-6)
    steps, step_sizes = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    coded = [(np.concatenate([[names[f] for f in b] for b in page]), np.repeat(np.arange(len(page)), [len(b) for b in page]), labels) for page, labels in rows]
    for _ in range(rounds):
        for ids, owner, labels in coded:
            scores = np.zeros((len(labels), 2))
            np.add.at(scores, owner, weights[ids])
            likely, pairs = _expected(scores, steps)
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1.0)
            gradient = np.zeros_like(weights)
            np.add.at(gradient, ids, (np.eye(2)[labels] - likely)[owner])
            gradient -= penalty * weights
            sizes += gradient**2
            weights += rate * gradient / np.sqrt(sizes)
            step_sizes += (seen - pairs) ** 2
            steps += rate * (seen - pairs) / np.sqrt(step_sizes)
    return PageModel({name: weights[i] for name, i in names.items()}, steps)


@cache
def default_model(pages: int = 600) -> PageModel:
    """The model trained on composed pages of many layouts; the same on every run."""
    return train(labelled_pages(pages))


def main_text(page: str | None, model: PageModel) -> str:
    found = blocks(page or "")
    return "\n\n".join(b.text for b, label in zip(found, model.decode(found)) if label)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add text, the main text of column html, and n_chars, its length in code points.

    Columns with these names are replaced. Blocks are joined by an empty line, in page order. NULL,
    empty pages and pages without main text give an empty text; broken markup is read as it stands.
    """
    chosen = model or default_model()

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(page.as_py(), chosen) for page in batch.column("html")]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return annotated(pages, add, "text string, n_chars bigint")

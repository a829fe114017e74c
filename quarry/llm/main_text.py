"""Main text of web pages: a graphical model over the tree of a page's blocks.

A page is parsed into its block elements. Each is content or not, with a
potential from its own features (what its tag and names say, how much text it
has and how much of that is links) and one from whether its parent is content.
Sum-product message passing, up from the leaves and down again, gives each block
its probability. The text of the blocks with at least one half is the main text.
Both kinds of potentials are learned from labelled pages. The pages of a batch
are one forest, in which all blocks of a depth are handled at once.

References are decoded, white space inside a block becomes one space, and blocks
are joined by newlines in page order. Scripts, styles and the head are never
text; formulas are, without the source in their annotations. Null and empty pages
have an empty text; broken markup is read leniently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices

HTML_BYTES = 8_000_000

_HIDDEN = {"script", "style", "head", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "title", "annotation", "annotation-xml"}
#: What may stand in a head. Anything else ends one whose end tag is left out.
_IN_HEAD = {"html", "head", "title", "base", "link", "meta", "style", "script", "noscript", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul button".split()
)
#: Elements that end when one of the others begins beside them.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_TAG_GROUPS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "button"}, {"article"}, {"main"}, {"section"},
               {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "dd", "dt"}, {"ul", "ol", "dl"}, {"body", "html", "div"}]
#: Words in names of elements that hold no main text, and of those that do.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|header|login|masthead|"
    r"menu|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|reply|respond|search|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[\s_-])"
)
_MAIN = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])")


class _Page(HTMLParser):
    """The block elements of a page, and the runs of text between their tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.parents, self.depths, self.features = [-1], [0], [[0.0] * (len(_TAG_GROUPS) + 2)]
        self.runs: list[tuple[int, str]] = []
        self.link_chars = [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden, self.links, self.pieces = [], 0, []
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.runs.append((self.open[-1][1], text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if self.hidden == ["head"] and tag != "head":
            if tag not in _IN_HEAD:
                self.hidden = []
            elif tag in _HIDDEN:
                self.hidden.append(tag)
        if self.hidden or tag in _VOID:
            return
        if tag in _HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag in _BLOCKS:
            self._end_run()
            self.links = 0
            while tag in _ENDED_BY.get(self.open[-1][0], ()):
                self.open.pop()
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            row = [float(tag in group) for group in _TAG_GROUPS]
            self.features.append([*row, float(bool(_BESIDE.search(names))), float(bool(_MAIN.search(names)))])
            self.parents.append(self.open[-1][1])
            self.depths.append(self.depths[self.open[-1][1]] + 1)
            self.link_chars.append(0)
            self.open.append((tag, len(self.parents) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in _BLOCKS:
            self._end_run()
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
            if at:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.link_chars[self.open[-1][1]] += len(data)


class _Forest:
    """The blocks of many pages, with the features of each."""

    def __init__(self, pages: list[_Page]) -> None:
        self.starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s) for p, s in zip(pages, self.starts)])
        depths = np.concatenate([p.depths for p in pages])
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1)))
        chars, stops = np.zeros(len(depths)), np.zeros(len(depths))
        for page, start in zip(pages, self.starts.tolist()):
            for node, text in page.runs:
                chars[start + node] += len(text)
                stops[start + node] += text[-1] in ".!?…。\"'”»:;"
        links = np.concatenate([p.link_chars for p in pages]) / np.maximum(chars, 1)
        own = np.concatenate([np.array(p.features) for p in pages])
        size = np.log1p(chars) / 5
        more = [np.ones(len(chars)), chars > 0, size, np.minimum(links, 1), stops > 0, size * (links < 0.3)]
        self.features = np.column_stack([own, *more])

    def beliefs(self, weights: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each block to be content, and those of each pair of parent and child."""
        local = np.zeros((len(self.parents), 2))
        local[:, 1] = self.features @ weights
        up = np.zeros_like(local)
        for level in reversed(self.levels[1:]):
            up[level] = np.logaddexp(edges[:, 0] + local[level, :1], edges[:, 1] + local[level, 1:])
            for state in (0, 1):
                local[:, state] += np.bincount(self.parents[level], up[level, state], len(local))
        whole, pairs = local.copy(), np.zeros((len(local), 2, 2))
        for level in self.levels[1:]:
            above = whole[self.parents[level]] - up[level]
            whole[level] += np.logaddexp(above[:, :1] + edges[0], above[:, 1:] + edges[1])
            joint = above[:, :, None] + edges + local[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
        return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500))), pairs


def fit_content_model(labelled: DataFrame, max_pages: int = 2000, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Potentials learned from at most `max_pages` pages with html and text, their main text by line."""
    rows = labelled.select("html", "text").where("html is not null").limit(max_pages).collect()
    pages = [_Page(row.html) for row in rows]
    if not pages:
        raise ValueError("there are no labelled pages to learn from")
    forest = _Forest(pages)
    labels = np.concatenate([_labels(page, row.text or "") for page, row in zip(pages, rows)])
    child = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[forest.parents[child]], labels[child]), 1)
    parameters = np.zeros(forest.features.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):  # Adam on the log-likelihood of the labels
        content, pairs = forest.beliefs(parameters[:-4], parameters[-4:].reshape(2, 2))
        slope = np.concatenate([forest.features.T @ (labels - content), (seen - pairs[child].sum(axis=0)).ravel()])
        slope = slope / len(labels) - 1e-4 * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters = parameters + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def _labels(page: _Page, text: str) -> np.ndarray:
    """A block is content if most text in and below it is in the main text."""
    lines = {" ".join(line.split()) for line in text.split("\n")}
    balance = np.zeros(len(page.parents))
    for node, run in page.runs:
        balance[node] += len(run) if run in lines else -len(run)
    for node in range(len(balance) - 1, 0, -1):
        balance[page.parents[node]] += balance[node]
    return (balance > 0).astype(int)


def extract_main_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The pages without html, with their main text as a column text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = pages.select(*[c for c in pages.columns if c not in ("html", "text")], "html")
    schema = kept.withColumn("html", F.lit("")).withColumnRenamed("html", "text").schema
    return kept.mapInArrow(partial(_extract, model=shared), schema)


def _extract(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html", HTML_BYTES):
        pages = [_Page(html or "") for html in batch["html"].to_pylist()]
        forest = _Forest(pages)
        content = forest.beliefs(*model.value)[0] >= 0.5
        texts = [
            "\n".join(text for node, text in page.runs if content[start + node])
            for page, start in zip(pages, forest.starts.tolist())
        ]
        columns = [*batch.columns[:-1], pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "text"])

"""Main text of web pages, chosen element by element by boosted trees.

Every element of a page is described by its tag, the words in its class, id
and role, the text and link text of its subtree, its depth and its siblings.
Gradient-boosted trees turn that into log-odds of being part of the article.
Choices must fit together: inside a menu there is no article. So the best
choice is made for the whole tree at once, where dropping an element drops
all it contains.

The trees are trained on generated pages, whose layouts and names vary and
whose roles are known.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from tempest.llm.dom import Page
from tempest.llm.textkernel import pieces
from tempest.sources.tables import read_table

TRAINING_PAGES = 800
TREES = 40
DEPTH = 4
LABEL_BUCKETS = 128
TAG_BUCKETS = 64
WORDS = TAG_BUCKETS + LABEL_BUCKETS
#: Limits at which counted features become yes-or-no ones.
STEPS = {
    "text": [1, 20, 60, 150, 400, 1200], "share": [0.02, 0.1, 0.3, 0.6, 0.9],
    "links": [0.05, 0.2, 0.5, 0.8], "density": [5, 15, 40, 100], "depth": [2, 3, 4, 6, 9],
    "siblings": [1, 3, 6, 12], "alike": [0.3, 0.6, 0.9], "place": [0.1, 0.3, 0.6, 0.9],
}


def _describe(page: Page) -> tuple[np.ndarray, list[list[int]]]:
    """Counted features of each element, and buckets of the words in its tag and
    labels and in those of the elements around it."""
    count = len(page.tags)
    text, links = np.zeros(count), np.zeros(count)
    in_link = [False] * count
    depth, children = [0] * count, [[] for _ in range(count)]
    for i in range(1, count):
        parent = page.parents[i]
        in_link[i] = in_link[parent] or page.tags[i] == "a"
        depth[i] = depth[parent] + 1
        children[parent].append(i)
    for i, piece in page.texts:
        size = len(piece.strip())
        text[i] += size
        links[i] += size * in_link[i]
    nodes = np.ones(count)
    for i in range(count - 1, 0, -1):
        parent = page.parents[i]
        text[parent] += text[i]
        links[parent] += links[i]
        nodes[parent] += nodes[i]
    siblings, alike, place = np.zeros(count), np.zeros(count), np.zeros(count)
    for own in children:
        tags = Counter(page.tags[i] for i in own)
        for k, i in enumerate(own):
            siblings[i], alike[i], place[i] = len(own), tags[page.tags[i]] / len(own), k / len(own)
    values = np.stack([text, text / max(text[0], 1), links / np.maximum(text, 1), text / nodes,
                       np.array(depth), siblings, alike, place])
    buckets: list[list[int]] = []
    around: list[set[int]] = []
    for tag, label, parent in zip(page.tags, page.labels, page.parents):
        own = [_bucket(tag, TAG_BUCKETS)]
        if label:
            own += [TAG_BUCKETS + _bucket(w, LABEL_BUCKETS)
                    for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower())]
        outside = around[parent] | {WORDS + b for b in buckets[parent]} if parent >= 0 else set()
        buckets.append(own)
        around.append(outside)
    return values, [own + sorted(outside) for own, outside in zip(buckets, around)]


@cache
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode()) % size


def _features(described: list[tuple[np.ndarray, list[list[int]]]]) -> np.ndarray:
    """Yes-or-no features: steps of the counted ones, words of the element and of those around it."""
    values = np.concatenate([d[0] for d in described], axis=1)
    steps = [row > limit for row, limits in zip(values, STEPS.values()) for limit in limits]
    words = np.zeros((values.shape[1], 2 * WORDS), bool)
    rows = [own for d in described for own in d[1]]
    words[np.repeat(np.arange(len(rows)), [len(r) for r in rows]), [b for r in rows for b in r]] = True
    return np.column_stack([*steps, words])


def boosted_trees(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trees of fixed depth for log-odds: the feature each node tests, and the value of each leaf."""
    x = features.astype(np.float32)
    score = np.zeros(len(labels))
    tests = np.zeros((TREES, 2 ** DEPTH), np.int64)
    leaves = np.zeros((TREES, 2 ** DEPTH))
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        pull = np.stack([labels - chance, chance * (1 - chance)], axis=1).astype(np.float32)
        node = np.ones(len(labels), np.int64)
        for parent in range(1, 2 ** DEPTH):
            own = np.flatnonzero(node == parent)
            if len(own):
                yes, total = x[own].T @ pull[own], pull[own].sum(axis=0)
                no = total - yes
                gain = yes[:, 0] ** 2 / (yes[:, 1] + 1) + no[:, 0] ** 2 / (no[:, 1] + 1)
                tests[t, parent] = gain.argmax()
                node[own] = 2 * parent + features[own, tests[t, parent]]
        node -= 2 ** DEPTH
        sums = [np.bincount(np.maximum(node, 0), pull[:, k], 2 ** DEPTH) for k in (0, 1)]
        leaves[t] = 0.3 * sums[0] / (sums[1] + 1)
        score += leaves[t][node]
    return tests, leaves


def _log_odds(features: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for tests, leaves in zip(*model):
        node = np.ones(len(features), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + features[rows, tests[node]]
        total += leaves[node - 2 ** DEPTH]
    return total


def kept_elements(parents: list[int], odds: list[float]) -> list[bool]:
    """The choice with the greatest total log-odds in which a dropped element keeps nothing inside."""
    count = len(parents)
    keep, drop = list(odds), [-x for x in odds]
    for i in range(count - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = [True] * count
    for i in range(1, count):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


#: Names that sites give to the parts of a page, by role.
ARTICLE_NAMES = "content article post entry main story text body post-content entry-content article-body".split()
OTHER_NAMES = {
    "menu": "nav menu navbar navigation breadcrumbs topbar tabs pagination pager".split(),
    "head": "header masthead banner site-header logo top".split(),
    "foot": "footer site-footer copyright legal bottom credits".split(),
    "side": "sidebar aside widget related recommended popular trending rail more-stories".split(),
    "advert": "ad ads advert advertisement sponsored promo banner-ad sponsor adsense".split(),
    "notice": "notice cookie cookies consent alert message gdpr popup modal newsletter subscribe".split(),
    "form": "form search login signup subscribe-form contact".split(),
    "comments": "comments comment replies responses discussion reader-comments disqus".split(),
    "share": "share social sharing follow buttons tools byline-tools".split(),
}
OWN_TAGS = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form"}


def training_page(rng: random.Random) -> str:
    """A generated page; ``data-part`` is 1 on elements of the article and 0 on all others."""
    def words(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(1, 10) for _ in range(rng.randint(low, high)))

    def element(tag: str, part: int, inside: str, name: str = "") -> str:
        label = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f'<{tag}{label} data-part="{part}">{inside}</{tag}>'

    def paragraphs(part: int, low: int, high: int) -> str:
        found = []
        for _ in range(rng.randint(low, high)):
            body = words(1, rng.choice([3, 10, 40, 150]))
            if rng.random() < 0.3:
                body += element(rng.choice(["b", "em", "a", "span"]), part, words(1, 8))
            kind = rng.choice(["p"] * 8 + ["blockquote", "h2", "pre", "ul", "div", "table"])
            if kind == "ul":
                body = "".join(element("li", part, words(1, 20)) for _ in range(rng.randint(1, 6)))
            if kind == "table":
                body = element("tr", part, "".join(element("td", part, words(1, 5)) for _ in range(3)))
            found.append(element(kind, part, body))
        return "".join(found)

    def other(role: str) -> str:
        if role in ("menu", "share", "foot") or role in ("side", "head") and rng.random() < 0.6:
            links = [element("a", 0, words(1, 4)) for _ in range(rng.randint(1, 12))]
            inside = element("ul", 0, "".join(element("li", 0, x) for x in links)) \
                if rng.random() < 0.6 else " ".join(links)
            if role == "foot" or rng.random() < 0.2:
                inside = words(1, 25) + inside * rng.randint(0, 1)
        elif role == "form":
            inside = element("label", 0, words(1, 4)) + "<input>" + element("button", 0, words(1, 2))
        elif role == "comments":
            inside = "".join(element("div", 0, paragraphs(0, 1, 2), rng.choice(["comment", "reply", ""]))
                             for _ in range(rng.randint(1, 6)))
        else:
            inside = words(1, 40) if rng.random() < 0.6 else paragraphs(0, 1, 3)
        tag = OWN_TAGS.get(role, "div") if rng.random() < 0.6 else rng.choice(["div", "section"])
        named = tag in ("div", "section") or rng.random() < 0.4
        return element(tag, 0, inside, rng.choice(OTHER_NAMES[role]) if named else "")

    def some(roles: list[str], rate: float) -> str:
        return "".join(other(r) for r in roles if rng.random() < rate)

    title = element("h1", 1, words(1, 12)) if rng.random() < 0.8 else ""
    if rng.random() < 0.2:
        title = element("header", 1, title)
    inner = title + paragraphs(1, 1, 4) + some(["advert", "advert", "share", "side", "notice"], 0.3) + paragraphs(1, 0, 8)
    inner += some(["share", "comments", "notice"], 0.15)
    tag = rng.choice(["article", "article", "article", "main", "div", "section"])
    named = tag in ("div", "section") or rng.random() < 0.3
    article = element(tag, 1, inner, rng.choice(ARTICLE_NAMES) if named else "")
    page = some(["notice", "head", "menu", "advert", "form"], 0.5) + article
    page += some(["comments", "side", "advert", "form", "share", "notice"], 0.3) + some(["foot"], 0.8)
    if rng.random() < 0.3:
        page = element("div", 1, page, rng.choice(["page", "wrapper", "container", ""]))
    return f'<html data-part="1"><body data-part="1">{page}</body></html>' if rng.random() < 0.8 else page


@cache
def article_model() -> tuple[np.ndarray, np.ndarray]:
    """Train the trees on ``TRAINING_PAGES`` generated pages; the result is always the same."""
    rng = random.Random(11)
    pages = [Page(training_page(rng)) for _ in range(TRAINING_PAGES)]
    labels = np.array([0.0 if 'data-part="0"' in mark else 1.0 for p in pages for mark in p.marks])
    return boosted_trees(_features([_describe(p) for p in pages]), labels)


def main_texts(sources: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The main text of each page, white space as single spaces."""
    pages = [Page(source) for source in sources]
    odds = _log_odds(_features([_describe(p) for p in pages]), model).tolist()
    found, at = [], 0
    for page in pages:
        kept = kept_elements(page.parents, odds[at:at + len(page.tags)])
        at += len(page.tags)
        found.append(" ".join("".join(text if kept[i] else " " for i, text in page.texts).split()))
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text, and ``n_chars``, its length in code points.

    Other columns stay, except those named ``text`` or ``n_chars``. Null and
    empty pages give an empty text.
    """
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]
    model = article_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = main_texts([x or "" for x in batch.column("html").to_pylist()], model)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*kept, "text", "n_chars"])

    schema = StructType([*pages.select(kept).schema]).add("text", StringType()).add("n_chars", LongType())
    return pages.select(*kept, "html").mapInArrow(extract, schema)


def main_text_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))

"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is read into leaf blocks: stretches of text that no block-level tag
interrupts. Each block is described by its ancestor tags, the words in their
class and id attributes, and its text. A CRF with two labels, main text or
not, scores whole sequences of blocks and Viterbi decoding picks the best one.
It is trained in numpy on made-up labelled pages of many layouts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadlytics.llm.common import map_batches

BLOCK_TAGS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary table tbody "
    "td tfoot th thead title tr ul").split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag on the left ends an open tag on the right first.
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}

#: What stands in these tags is not shown. In the second group it is no markup either.
HIDDEN = frozenset("iframe noscript object script select style svg template textarea".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in ("script", "style", "textarea")}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Ancestor tags and, by group, the words of class and id attributes that tell about a block.
ANCESTORS = ("article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "section", "head", "figure",
             "blockquote", "pre", "menu", "button", "label", "dialog", "details")
NAME_GROUPS = {
    "content": "content article post entry story body text main prose",
    "menu": "menu nav navigation navbar breadcrumb breadcrumbs toc pagination pager tabs links",
    "frame": "header masthead footer sidebar side rail widget related recommended more trending popular",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner commercial",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup paywall disclaimer",
    "comment": "comment comments reply replies discussion disqus respond reviews",
    "share": "share sharing social follow author byline meta tags",
}
_GROUP_OF = {word: group for group, words in NAME_GROUPS.items() for word in words.split()}
OWN = ("h1", "h2", "h3", "p", "li", "td", "div", "title", "a", "article")
TEXT = ("always", "words<4", "words<12", "words<40", "words>=40", "links>half", "links>0", "ends a sentence", "copyright", "first", "last")
NAMES = [*(f"in {t}" for t in ANCESTORS), *(f"named {g}" for g in NAME_GROUPS), *(f"is {t}" for t in OWN), *TEXT]
_PLACE = {name: k for k, name in enumerate(NAMES)}


@lru_cache(maxsize=10_000)
def _tag_features(tag: str, attributes: str) -> frozenset[int]:
    """What a tag tells about everything inside it."""
    found = {_PLACE[f"in {tag}"]} if tag in ANCESTORS else set()
    for match in _NAMES.finditer(attributes):
        for word in re.split(r"[^a-z]+", next(x for x in (*match.groups(), "") if x is not None).lower()):
            if word in _GROUP_OF:
                found.add(_PLACE[f"named {_GROUP_OF[word]}"])
    return frozenset(found)


def leaf_blocks(page: str) -> list[tuple[str, frozenset[int]]]:
    """Text and features of every leaf block that holds text, in page order."""
    out: list[tuple[str, frozenset[int]]] = []
    open_: list[tuple[str, frozenset[int]]] = [("", frozenset())]  # tag, and features of all tags up to it
    parts: list[str] = []
    inside: Counter[str] = Counter()
    linked = hidden = 0
    owner = open_[0]
    endless: set[str] = set()

    def end(k: int) -> None:
        """End the open tags from the k-th on; what the page leaves unclosed ends with its parent."""
        nonlocal hidden
        for tag, _ in open_[k:]:
            inside[tag] -= 1
            hidden -= tag in HIDDEN
        del open_[k:]

    def text(piece: str) -> None:
        nonlocal linked, owner
        if piece and not hidden:
            piece = html.unescape(piece)
            if not parts:
                piece = piece.lstrip()
                if not piece:
                    return
                owner = (next((x[0] for x in reversed(open_) if x[0] in BLOCK_TAGS), ""), open_[-1][1])
            parts.append(piece)
            linked += len(piece) if inside["a"] else 0

    def close() -> None:
        nonlocal linked
        whole = " ".join("".join(parts).split())
        if whole:
            words, share = whole.count(" ") + 1, linked / len(whole)
            told = ["always", "words<4" if words < 4 else "words<12" if words < 12 else "words<40" if words < 40 else "words>=40"]
            told += ["links>half"] * (share > 0.5) + ["links>0"] * (share > 0) + ["ends a sentence"] * (whole[-1] in ".!?:\"”»")
            told += ["copyright"] * ("©" in whole or "all rights reserved" in whole.lower())
            told += [f"is {owner[0]}"] * (owner[0] in OWN)
            out.append((whole, owner[1] | {_PLACE[x] for x in told}))
        parts.clear()
        linked = 0

    at = 0
    while match := _MARKUP.search(page, at):
        text(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1] and inside[tag]:
            end(next(k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == tag))
        if tag in BLOCK_TAGS and not hidden:
            close()
        elif tag == "br":
            text(" ")
        if not match[1] and tag not in VOID_TAGS and not (match[3].endswith("/") and tag not in RAW_ENDS):
            if tag in RAW_ENDS and tag not in endless:
                if over := RAW_ENDS[tag].search(page, at):
                    at = over.end()
                    continue
                endless.add(tag)
            ends = ENDS_ITSELF.get(tag, {"p"} if tag in BLOCK_TAGS else set())
            for k in range(len(open_) - 1, 0, -1) if ends else ():
                if open_[k][0] in ends:
                    end(k)
                    break
                if open_[k][0] in BLOCK_TAGS or open_[k][0] in HIDDEN:
                    break
            open_.append((tag, open_[-1][1] | _tag_features(tag, match[3])))
            inside[tag] += 1
            hidden += tag in HIDDEN
    text(page[at:])
    close()
    if out:
        out[0] = (out[0][0], out[0][1] | {_PLACE["first"]})
        out[-1] = (out[-1][0], out[-1][1] | {_PLACE["last"]})
    return out


def labelled_pages(count: int, seed: int = 31) -> Iterator[tuple[str, set[str]]]:
    """Made-up pages of varied layout, each with the set of its main blocks' texts."""
    random = np.random.default_rng(seed)
    pick = lambda *items: items[random.integers(len(items))]
    word = lambda: "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), random.integers(2, 9)))
    serial = iter(range(10**9))

    def words(low: int, high: int, end: str = "") -> str:
        text = f"{' '.join(word() for _ in range(random.integers(low, high)))} x{next(serial)}q{end}"
        return text.upper() if random.random() < 0.1 else text

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{word()}">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def clutter() -> str:
        return pick(
            lambda: f'<div class="{pick("ad", "advert", "sponsored", "promo-box", "banner")}">{words(2, 40, ".")}</div>',
            lambda: f'<div class="{pick("cookie-notice", "newsletter", "alert", "consent")}"><p>{words(4, 30, ".")}</p></div>',
            lambda: f'<aside class="{pick("sidebar", "related", "")}"><h3>{words(1, 4)}</h3><p>{words(3, 40, ".")}</p></aside>',
            lambda: f'<form><label>{words(1, 4)}</label><button>{words(1, 2)}</button><p>{words(3, 12, ".")}</p></form>',
            lambda: f'<div class="{pick("share", "social", "tags")}">{links(3)}</div>')()

    for _ in range(count):
        main: set[str] = set()

        def keep(text: str, main: set[str] = main) -> str:
            main.add(text)
            return text

        body = [f"<{h}>{keep(words(1, 12))}</{h}>" for h in [pick("h1", "h1", "h2")] if random.random() < 0.8]
        for _ in range(random.integers(1, 9)):
            draw = random.random()
            text = keep(words(1, pick(3, 10, 30, 90), pick(".", ".", "", "!", "###")))
            body.append(f"<ul><li>{text}</li></ul>" if draw < 0.07 else f"<blockquote>{text}</blockquote>" if draw < 0.1
                        else f"<h2>{text}</h2>" if draw < 0.15 else f"<p><b>{text}<br>" if draw < 0.3 else f"<p>{text}</p>")
            if random.random() < 0.12:
                body.append(clutter())
        comments = "".join(f"<p>{words(3, 40, '.')}</p>" for _ in range(random.integers(1, 5)))
        comments = f'<{pick("section", "div")} {pick("class", "id")}="{pick("comments", "discussion", "replies")}">{comments}</div>'
        inside, outside = pick((comments, ""), ("", comments), ("", ""), ("", ""))
        opening, closing = pick(("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"),
                                ("<main><article>", "</article></main>"), ('<div class="post-content">', "</div>"), ('<div id="content">', "</div>"))
        top = pick(f"<nav>{links(4)}</nav>", f"<header><p>{words(1, 8)}</p><nav>{links(5)}</nav></header>",
                   f'<div class="menu">{links(4)}</div>', f"<header>{words(1, 6)}</header>")
        foot = pick(f"<footer>&copy; {words(2, 20, '.')}</footer>", f'<div class="footer"><p>{words(2, 20, ".")}</p>{links(3)}</div>')
        around = [clutter() for _ in range(random.integers(0, 3))]
        yield (f"<html><head><title>{words(2, 9)}</title></head><body>{top}{''.join(around[:1])}{opening}{''.join(body)}{inside}"
               f"{closing}{outside}{''.join(around[1:])}{foot}</body></html>"), main


class BlockField:
    """Linear-chain CRF with the labels 0 (other) and 1 (main text)."""

    def __init__(self) -> None:
        self.weights, self.move = np.zeros((len(NAMES), 2)), np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> BlockField:
        """Maximise the likelihood of the labels with Adam over all pages at once."""
        longest = max(len(y) for _, y in pages)
        x = np.zeros((longest, len(pages), len(NAMES)))
        y, real = np.zeros((longest, len(pages), 2)), np.zeros((longest, len(pages), 1))
        for k, (features, labels) in enumerate(pages):
            x[:len(labels), k], real[:len(labels), k] = features, 1
            y[np.arange(len(labels)), k, labels] = 1
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.weights, self.move)]
        seen = np.einsum("tpi,tpj->ij", y[:-1], y[1:])
        for step in range(1, rounds + 1):
            score = x @ self.weights
            unit, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.move)
            alpha, scale = unit.copy(), np.ones_like(real)
            for t in range(longest):
                a = unit[t] * (alpha[t - 1] @ move if t else 1)
                scale[t] = a.sum(axis=1, keepdims=True)
                alpha[t] = a / scale[t]
            beta, gamma, pairs = np.ones_like(unit[0]), np.empty_like(unit), np.zeros((2, 2))
            for t in range(longest - 1, -1, -1):
                beta = np.where(real[t] > 0, beta, 1)
                gamma[t] = alpha[t] * beta / (alpha[t] * beta).sum(axis=1, keepdims=True)
                if t:
                    right = unit[t] * beta / scale[t]
                    pairs += move * ((alpha[t - 1] * real[t]).T @ right)
                    beta = np.where(real[t] > 0, right @ move.T, 1)
            slopes = (np.einsum("tpf,tpl->fl", x, (gamma - y) * real, optimize=True) / len(pages) + decay * self.weights,
                      (pairs - seen) / len(pages))
            for w, slope, (mean, square) in zip((self.weights, self.move), slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, blocks: list[frozenset[int]]) -> list[int]:
        """Viterbi labels of a page's blocks."""
        (stay0, to1), (to0, stay1) = self.move.tolist()
        weights, back, zero, one = self.weights.tolist(), [], 0.0, 0.0
        for k, features in enumerate(blocks):
            from0, from1 = (zero + stay0 >= one + to0, zero + to1 >= one + stay1)
            if k:
                zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1)
            back.append((0 if from0 else 1, 0 if from1 else 1))
            zero += sum(weights[f][0] for f in features)
            one += sum(weights[f][1] for f in features)
        label, out = int(one > zero), []
        for came in reversed(back):
            out.append(label)
            label = came[label]
        return out[::-1]


def train_field(pages: int = 400) -> BlockField:
    """Fit the field on made-up labelled pages."""
    examples = []
    for page, main in labelled_pages(pages):
        found = leaf_blocks(page)
        features = np.zeros((len(found), len(NAMES)))
        for k, (_, told) in enumerate(found):
            features[k, list(told)] = 1
        examples.append((features, np.array([int(text in main) for text, _ in found])))
    return BlockField().fit(examples)


def main_text(page: str, field: BlockField) -> str:
    """The page's main blocks, joined by blank lines."""
    blocks = leaf_blocks(page)
    labels = field.decode([told for _, told in blocks])
    return "\n\n".join(text for (text, _), label in zip(blocks, labels, strict=True) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages``.

    ``text`` is the main text of the whole ``html``: character references
    decoded, white space in a block joined to one blank, blocks in page order
    with a blank line between. It is empty for null, empty and text-free pages.
    Broken and cut-off markup is read as far as it goes. Repeated rows give
    repeated results; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_field())

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(page.as_py() or "", shared.value) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()),
                                          pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string")

"""Personal data in texts: patterns, plus spans found by a character-level BiLSTM with CRF transitions.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The network is trained in numpy on lines with labelled spans and
adds what the patterns miss, such as card numbers that fail their check digit
or phone numbers without a country code. All these kinds hold a digit or an at sign, so the
network reads the surroundings of each of those, never parts of words. They are cut into
overlapping windows; the windows' character scores are averaged, and one
Viterbi pass over the whole stretch decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadlytics.llm.common import map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_ADDRESS = re.compile(r"[^\s@]*+\s?@\s?\S*[^\s.,;:!?)]")
_BLANK = re.compile(r"\s|\Z")


def passes_luhn(digits: str) -> bool:
    """Check digit test of card numbers."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and without overlap within each kind, in the order of ``KINDS``."""
    found, end = [], 0
    for at in re.finditer("@", text):
        start = at.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at.start() and (domain := _DOMAIN.match(text, at.end())):
            end = domain.end()
            found.append(("email", start, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


# Characters as the network sees them: ASCII by itself with all digits alike, other letters, other characters, the outside.
LETTER, OTHER, OUTSIDE = 128, 129, 130
#: Label 0 is no personal data; a kind k begins with label 1 + 2k and goes on with 2 + 2k.
LABELS = 1 + 2 * len(KINDS)
WINDOW, CONTEXT = 64, 20


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes[(codes >= 0x30) & (codes <= 0x39)] = 0x30
    return np.where(codes < 128, codes, np.where((codes >= 0xC0) & (codes < 0x2000), LETTER, OTHER))


def labelled_lines(count: int, seed: int = 21) -> tuple[np.ndarray, np.ndarray]:
    """Made-up lines of ``WINDOW`` characters with labelled spans, and look-alikes that are no personal data."""
    random = np.random.default_rng(seed)
    pick = lambda items: items[random.integers(len(items))]
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    letters = lambda low, high: "".join(random.choice(list("abcdefghijklmnopqrstuvwxyzéèñöü"), random.integers(low, high)))
    latin = lambda low, high: "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), random.integers(low, high)))

    def personal(kind: str) -> str:
        if kind == "email" and random.random() < 0.3:  # long names
            return f"{latin(8, 20)}{pick(['.', '_', '-'])}{latin(3, 14)}{pick(['@', ' @ '])}{latin(4, 18)}.{pick(['com', 'org', 'net', 'de'])}"
        if kind == "email":
            domain = f"{latin(2, 9)}{pick(['', digits(1)])}.{pick(['com', 'org', 'net', 'de', 'co.uk', 'example.com'])}"
            return f"{latin(1, 9)}{pick(['', '.', '_'])}{pick(['', digits(2), latin(2, 6)])}{pick(['@', '@', '@', ' @ '])}{domain}"
        if kind == "ip":
            return ".".join(str(x) for x in random.integers(0, 256, 4))
        if kind == "card":
            n, gap = pick([16, 16, 16, 13, 15, 19]), pick(["", "", " ", "-"])
            return gap.join(re.findall(".{1,4}", digits(n)))
        return pick([f"+{digits(pick([1, 2]))} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                     f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}", f"0{digits(3)} {digits(7)}"])

    def harmless() -> str:
        code = "".join(random.choice(list("0123456789abcdef"), 40))
        return pick([f"{digits(1)}.{digits(1)}", f"version {digits(1)}.", str(random.integers(1900, 2100)), f'token = "{code}"',
                     code, f"{digits(2)}:{digits(2)}", f"{digits(pick([1, 2, 3, 5]))}", f"{digits(4)}-{digits(2)}-{digits(2)}",
                     f"${digits(3)}.{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(2)}", f"@{latin(3, 9)}"])

    lines, labels = np.full((count, WINDOW), OUTSIDE), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, spans = "", []
        shout, tail = random.random() < 0.15, pick(["", "", "", "", "!!", "***", "%%%", "$$$", "###"])
        while len(text) < 2 * WINDOW:
            draw = random.random()
            if draw < 0.28:
                k = int(random.integers(len(KINDS)))
                piece = personal(KINDS[k])
                spans.append((k, len(text), len(text) + len(piece)))
            else:
                piece = harmless() if draw < 0.4 else letters(1, 12)
            text += (piece.upper() if shout else piece) + tail + pick([" ", " ", " ", " ", ", ", ". ", "\n", " | "])
        start = int(random.integers(0, WINDOW))
        end = start + (WINDOW if random.random() < 0.8 else int(random.integers(10, WINDOW)))
        lines[row, :end - start] = encode(text)[start:end]
        tags = np.zeros(len(text), np.int64)
        for k, a, b in spans:
            tags[a:b], tags[a] = 2 + 2 * k, 1 + 2 * k
        labels[row, :end - start] = tags[start:end]
    return lines, labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Two LSTMs that read characters in either direction, label scores, and CRF transitions."""

    def __init__(self, hidden: int = 20, seed: int = 8):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {f"{d}{k}": random.normal(0, s, shape).astype(np.float32) for d in "fb" for k, s, shape in (
            ("x", 0.3, (OUTSIDE + 1, 4 * hidden)), ("h", 1 / np.sqrt(hidden), (hidden, 4 * hidden)))}
        self.weights |= {"out": random.normal(0, 0.2, (2 * hidden, LABELS)).astype(np.float32),
                         "move": np.zeros((LABELS, LABELS), np.float32)}

    def read(self, chars: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States of one LSTM over time-major characters, and what its gradients need."""
        h = c = np.zeros((chars.shape[1], self.hidden), np.float32)
        states, kept, n = [], [], self.hidden
        for x in chars:
            z = self.weights[d + "x"][x] + h @ self.weights[d + "h"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before = (h, c)
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n:] * squashed
            states.append(h)
            kept.append((*before, gates, new, squashed))
        return np.stack(states), kept

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Label scores of every character of equally long windows."""
        chars = windows.T
        both = np.concatenate([self.read(chars, "f")[0], self.read(chars[::-1], "b")[0][::-1]], axis=2)
        return (both @ self.weights["out"]).transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative log-likelihood of the label sequences."""
        chars, tags, n = windows.T, labels.T, self.hidden
        (ahead, kept_f), (back, kept_b) = self.read(chars, "f"), self.read(chars[::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        score = both @ self.weights["out"]
        # Scaled forward-backward pass of the CRF.
        unit, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.weights["move"])
        alpha, scale = np.empty_like(unit), np.empty(unit.shape[:2] + (1,), np.float32)
        for t in range(len(unit)):
            a = unit[t] * (alpha[t - 1] @ move if t else 1)
            scale[t] = a.sum(axis=1, keepdims=True)
            alpha[t] = a / scale[t]
        beta, pairs = np.ones_like(unit[0]), np.zeros_like(move)
        error = np.empty_like(unit)
        for t in range(len(unit) - 1, -1, -1):
            error[t] = alpha[t] * beta
            if t:
                right = unit[t] * beta / scale[t]
                pairs += move * (alpha[t - 1].T @ right)
                beta = right @ move.T
        np.subtract.at(error, (np.arange(len(tags))[:, None], np.arange(tags.shape[1])[None, :], tags), 1)
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        slopes = {"out": np.einsum("tbh,tbl->hl", both, error, optimize=True), "move": pairs}
        down = error @ self.weights["out"].T
        for d, kept, above, read in (("f", kept_f, down[:, :, :n], chars), ("b", kept_b, down[::-1, :, n:], chars[::-1])):
            to_h = to_c = np.zeros_like(above[0])
            zs = np.empty((*above.shape[:2], 4 * n), np.float32)
            for t in range(len(read) - 1, -1, -1):
                h, c, gates, new, squashed = kept[t]
                to_h = to_h + above[t]
                to_c = to_c + to_h * gates[:, 2 * n:] * (1 - squashed**2)
                raw = np.concatenate([to_c * new, to_c * c, to_h * squashed], axis=1)
                zs[t, :, :3 * n] = raw * gates * (1 - gates)
                zs[t, :, 3 * n:] = to_c * gates[:, :n] * (1 - new**2)
                to_c, to_h = to_c * gates[:, n:2 * n], zs[t] @ self.weights[d + "h"].T
            slopes[d + "h"] = np.einsum("tbh,tbz->hz", np.stack([k[0] for k in kept]), zs, optimize=True)
            flat = zs.reshape(-1, 4 * n)
            order = np.argsort(read.ravel(), kind="stable")
            seen, first = np.unique(read.ravel()[order], return_index=True)
            slopes[d + "x"] = np.zeros_like(self.weights[d + "x"])
            slopes[d + "x"][seen] = np.add.reduceat(flat[order], first)
        return slopes

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 10, batch: int = 64, rate: float = 0.012) -> Tagger:
        random, step = np.random.default_rng(2), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for round_ in range(rounds):
            order = random.permutation(len(windows))
            pace = rate * (1 - round_ / rounds)
            for k in range(0, len(order), batch):
                some, step = order[k:k + batch], step + 1
                for name, slope in self.gradients(windows[some], labels[some]).items():
                    mean, square = moments[name]
                    slope = slope / len(some)
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    self.weights[name] -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        return self

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi labels of one stretch of characters."""
        move, total, came = self.weights["move"], scores[0], np.empty(scores.shape, np.int64)
        for t in range(1, len(scores)):
            options = total[:, None] + move
            came[t] = options.argmax(axis=0)
            total = options.max(axis=0) + scores[t]
        path = [int(total.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            path.append(int(came[t, path[-1]]))
        return np.array(path[::-1])


def stretches(text: str) -> list[tuple[int, int]]:
    """Surroundings of all digits and at signs, up to the ends of the words they touch, joined where they meet."""
    found: list[tuple[int, int]] = []
    for match in _HINT.finditer(text):
        if found and match.end() + CONTEXT <= found[-1][1]:
            continue
        start, end = max(0, match.start() - CONTEXT), _BLANK.search(text, min(len(text), match.end() + CONTEXT)).start()
        if not found or start > found[-1][1]:
            while start and not text[start - 1].isspace():
                start -= 1
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def whole_words(text: str, spans: list[Span]) -> list[Span]:
    """Spans moved out to the ends of the words they cut; those that then meet become one, of the first one's kind.

    An e-mail address holds a single word on either side of its at sign.
    """
    out: list[Span] = []
    for kind, start, end in spans:
        while start and text[start - 1:start + 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1:end + 1].isalnum():
            end += 1
        if kind == "email" and (address := _ADDRESS.search(text, start, end)):
            start, end = address.span()
        if out and start < out[-1][2]:
            out[-1] = (*out[-1][:2], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out


def network_spans(texts: list[str], tagger: Tagger, batch: int = 2_000) -> list[list[Span]]:
    """Spans that the network finds in each text."""
    out: list[list[Span]] = [[] for _ in texts]
    parts = [(row, *part) for row, text in enumerate(texts) for part in stretches(text)]
    for k in range(0, len(parts), batch):
        some, windows, places = parts[k:k + batch], [], []
        scores = [np.zeros((end - start, LABELS)) for _, start, end in some]
        cover = [np.zeros((end - start, 1)) for _, start, end in some]
        for i, (row, start, end) in enumerate(some):
            codes = encode(texts[row][start:end])
            for at in range(0, max(1, len(codes) - WINDOW // 2), WINDOW // 2):
                window = np.full(WINDOW, OUTSIDE)
                window[:len(codes[at:at + WINDOW])] = codes[at:at + WINDOW]
                windows.append(window)
                places.append((i, at))
        for first in range(0, len(windows), batch):
            for (i, at), score in zip(places[first:first + batch], tagger.scores(np.stack(windows[first:first + batch])), strict=True):
                scores[i][at:at + WINDOW] += score[:len(scores[i]) - at]
                cover[i][at:at + WINDOW] += 1
        for (row, start, _), score, times in zip(some, scores, cover, strict=True):
            path = tagger.best_path(score / times)
            # Something always stands between two spans, so touching labels of one kind are one span.
            kinds = (path + 1) // 2
            edges = np.flatnonzero(np.diff(np.concatenate([[0], kinds, [0]])))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if kinds[a]:
                    out[row].append((KINDS[kinds[a] - 1], start + int(a), start + int(b)))
    return [whole_words(text, spans) for text, spans in zip(texts, out, strict=True)]


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans, and all spans: the network adds those that hold a digit or at sign and touch no pattern span."""
    out = []
    for text, found in zip(texts, network_spans(texts, tagger), strict=True):
        base = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in base)
        added = []
        ends = np.array([b for _, b in taken])
        for kind, a, b in found:
            k = int(np.searchsorted(ends, a, "right")) if taken else 0
            if _HINT.search(text, a, b) and not (k < len(taken) and taken[k][0] < b):
                added.append((kind, a, b))
        out.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SCHEMA = "doc_id long, base array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>"


def _find(batch: pa.RecordBatch, tagger: Tagger) -> Iterator[pa.RecordBatch]:
    text = batch.column("text").fill_null("")
    rows = np.flatnonzero(pc.match_substring_regex(text, "[0-9@]").to_numpy(zero_copy_only=False))
    base: list[list[dict]] = [[] for _ in range(len(text))]
    spans: list[list[dict]] = [[] for _ in range(len(text))]
    for k in range(0, len(rows), 500):
        some = rows[k:k + 500]
        for row, pair in zip(some, find_spans(text.take(pa.array(some)).to_pylist(), tagger), strict=True):
            base[row], spans[row] = ([{"kind": kind, "start": a, "end": b} for kind, a, b in found] for found in pair)
    yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(base, _SPANS), pa.array(spans, _SPANS)],
                                     ["doc_id", "base", "spans"])


def find_personal_data(docs: DataFrame, training_lines: int = 2_000) -> DataFrame:
    """Return ``doc_id, base, spans`` for every row of ``docs``: pattern spans, and those plus the network's.

    A span is its kind and its bounds in code points, end exclusive; spans are
    sorted by kind as in ``KINDS``, then start. Null and empty texts have no
    spans; repeated rows give repeated results; other columns are ignored.
    """
    tagger = Tagger().fit(*labelled_lines(training_lines))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return map_batches(docs.select("doc_id", "text"), lambda batch: _find(batch, shared.value), SCHEMA)

"""Find personal data: plain forms by rule, other ways to write them with a trained character tagger.

Rules find e-mail and IP addresses, payment card and international phone numbers. A bidirectional LSTM with CRF
transitions is trained on spans that they label, half of them rewritten into forms that the rules don't know: phone
numbers as they are dialled at home, spelled-out mail addresses, addresses and numbers with other signs in between. It
reads the texts in overlapping windows, whose tags are put together before
spans are made of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.buffers import slices
from cohortlab.llm.frames import stored
from cohortlab.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
#: Labelled pieces of text that the tagger is fitted to, at most: half without personal data, the rest shared by the kinds.
SAMPLE = 3000
#: Characters that are read together, and how many of them two neighbouring windows share.
WINDOW, OVERLAP = 192, 64
HIDDEN = 16
TRAINING_STEPS = 350
TRAINING_CHARS = 96

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_GROUPS = re.compile(r"[0-9(][0-9 ().-]{8,}")
#: The at sign in a spelled-out mail address.
_AT = re.compile(r"[(\[]at[)\]]")
_OTHER_EMAIL = re.compile(r"[^\s@(\[]+ ?(?:@|[(\[]at[)\]]) ?[^\s@.(\[]+(?:(?:\.| ?[(\[]dot[)\]] ?)[^\s@.(\[]+)+")
_OTHER_IP = re.compile(r"([0-9]{1,3})(?: ?\[?\.\]? ?([0-9]{1,3}))(?: ?\[?\.\]? ?([0-9]{1,3}))(?: ?\[?\.\]? ?([0-9]{1,3}))")
#: What every kind of data holds, and the context that is cut out with it for training.
_MARK = re.compile(r"[0-9]{3}|@")
_BEFORE, _AFTER = 30, 60
_SYMBOLS = 40


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all data in its plain form, in that order; spans of one kind do not overlap."""
    out, upto, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > upto and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            upto = domain.end()
            out.append((start, 0, upto))
        at = text.find("@", max(at + 1, upto))
    if _DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def plausible(kind: int, text: str) -> bool:
    """Whether a span that the tagger found has what its kind can't do without."""
    digits = _digits(text)
    if kind == 0:
        return _OTHER_EMAIL.fullmatch(text) is not None
    if kind == 1:
        parts = _OTHER_IP.fullmatch(text)
        return parts is not None and all(int(p) <= 255 for p in parts.groups())
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn(digits) and re.search(r"[^0-9 ./_-]", text) is None
    return 9 <= len(digits) <= 15 and len(re.findall(r"[0-9]+", text)) >= 3 and re.search(r"[^0-9 ().+-]", text) is None


def rewritten(kind: int, text: str, way: int) -> str:
    """Data in its plain form, written in one of two other ways."""
    if kind == 0:
        name, _, host = text.partition("@")
        return [f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name}(at){host}"][way]
    if kind == 1:
        return text.replace(".", ["[.]", " . "][way])
    if kind == 2:
        digits = _digits(text)
        return ["./"[way].join(digits[k: k + 4] for k in range(0, len(digits), 4))][0]
    code, _, rest = text[1:].partition(" ")
    if not rest:
        return text
    return [rest if code == "1" or rest[0] == "0" else f"0{rest}", f"00{code} {rest}"][way]


def _symbol_table() -> np.ndarray:
    """Symbols of the first 128 code points: signs on their own, others by class. 0 is padding, 1 any other letter."""
    table, free = np.ones(128, np.int64), iter(range(7, _SYMBOLS))
    for point in range(128):
        c = chr(point)
        table[point] = (2 if c.isdigit() else 3 if c.islower() else 4 if c.isupper() else 5 if c == " " else 6 if c in "\t\n\r\v\f"
                        else next(free) if c in "@.+-()_%:/,=\"'#*;<>&!?[]|" else 1)
    return table


_TABLE = _symbol_table()


def symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _TABLE[np.minimum(points, 127)], 1)


def marked_pieces(text: str) -> Iterator[str]:
    """All places of a text that may hold personal data, with some context; no two overlap."""
    upto = 0
    while mark := _MARK.search(text, upto):
        yield text[max(upto, mark.start() - _BEFORE): mark.end() + _AFTER]
        upto = mark.end() + _AFTER


def unclear(piece: str, spans: list[tuple[int, int, int]]) -> bool:
    """Whether a piece has digits in groups that no rule labels: they may be a phone number in another form."""
    return any(plausible(3, m[0].strip(" .-")) and not any(a < m.end() and m.start() < b for a, _, b in spans) for m in _GROUPS.finditer(piece))


def training_pieces(docs: DataFrame, sample: int = SAMPLE) -> list[str]:
    """Different pieces of the texts to learn from: so many with each kind of data, and so many without any.

    Those with the lowest hashes are drawn. A task hands on no more of them than are needed.
    """
    most = [sample // (2 * len(KINDS))] * len(KINDS) + [sample // 2]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, int]] = [{} for _ in most]
        limits = [1 << 63] * len(most)

        def lowest(kind: int) -> list[tuple[str, int]]:
            return sorted(held[kind].items(), key=lambda p: (p[1], p[0]))[:most[kind]]

        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                for text in pc.fill_null(part.column("text"), "").to_pylist():
                    for piece in marked_pieces(text):
                        place = xxhash.xxh64_intdigest(piece.encode("utf-8", "surrogatepass")) >> 1
                        if place > max(limits) or any(piece in h for h in held):
                            continue
                        spans = rule_spans(piece)
                        if unclear(piece, spans):
                            continue
                        for kind in {s[1] for s in spans} or {len(KINDS)}:
                            if place <= limits[kind]:
                                held[kind][piece] = place
                            if len(held[kind]) > 2 * most[kind]:
                                held[kind] = dict(lowest(kind))
                                limits[kind] = max(held[kind].values(), default=-1)
        rows = [(kind, piece, place) for kind in range(len(most)) for piece, place in lowest(kind)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.string(), pa.int64()))],
                                         ["kind", "piece", "place"])

    drawn = stored(docs.select("text").mapInArrow(draw, "kind int, piece string, place long"))
    pieces = [r["piece"] for kind, n in enumerate(most)
              for r in drawn.filter(F.col("kind") == kind).distinct().orderBy("place", "piece").limit(n).collect()]
    return list(dict.fromkeys(pieces))


def fit_tagger(pieces: list[str], seed: int = 0, steps: int = TRAINING_STEPS) -> Tagger | None:
    """Train on pieces of text that the rules label; None if there is nothing to learn from.

    In half of the pieces, by their hash, the first span is written in another way, so that the tagger learns those
    forms too.
    """
    x, y = np.zeros((TRAINING_CHARS, len(pieces)), np.int64), np.zeros((TRAINING_CHARS, len(pieces)), np.int64)
    for k, piece in enumerate(pieces):
        spans = rule_spans(piece)
        draw = xxhash.xxh64_intdigest(piece.encode("utf-8", "surrogatepass"))
        if draw & 1 and spans:
            start, kind, end = spans[0]
            other = rewritten(kind, piece[start: end], draw >> 1 & 1)
            piece, end = piece[:start] + other + piece[end:], start + len(other)
            spans = [(start, kind, end)] + [s for s in rule_spans(piece) if s[2] <= start or s[0] >= end]
        own = symbols(piece[:TRAINING_CHARS])
        x[:len(own), k] = own
        for start, kind, end in spans:
            y[start: end, k] = kind + 1
    return Tagger.new(_SYMBOLS, len(KINDS) + 1, HIDDEN, seed).train(x, y, steps, seed=seed) if y.any() else None


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Plausible spans that the tagger finds in whole texts.

    Each character's tag is taken from the window in which it is farther from
    the edge. All kinds need a digit or an at sign, spelled out or not, so windows
    without one can't hold a span and are not read.
    """
    step = WINDOW - OVERLAP
    tags, windows = [np.zeros(len(t), np.int8) for t in texts], []
    for k, text in enumerate(texts):
        own = symbols(text)
        marks = np.r_[np.flatnonzero((own == 2) | (own == _TABLE[64])), [m.start() for m in _AT.finditer(text)]].astype(np.int64)
        # A mark is in the window that starts at or before it, and perhaps in the overlap with the one before.
        starts = np.unique(np.concatenate([marks // step, np.maximum(marks - OVERLAP, 0) // step])) * step
        for start in starts.tolist():
            windows.append((k, start, own[start: start + WINDOW]))
    for low in range(0, len(windows), 1024):
        part = windows[low: low + 1024]
        x = np.zeros((WINDOW, len(part)), np.int64)
        for j, (_, _, own) in enumerate(part):
            x[:len(own), j] = own
        found = tagger.decode(x)
        for j, (k, start, own) in enumerate(part):
            first = OVERLAP // 2 if start else 0
            last = len(own) if start + WINDOW >= len(tags[k]) else WINDOW - OVERLAP // 2
            tags[k][start + first: start + last] = found[first: last, j]
    out = []
    for text, own in zip(texts, tags):
        cuts = np.flatnonzero(np.diff(own, prepend=0, append=0))
        spans = []
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if kind := int(own[start]):
                piece = text[start: end]
                start, end = start + len(piece) - len(piece.lstrip(" ,;:")), end - len(piece) + len(piece.rstrip(" .,;:-"))
                if start < end and plausible(kind - 1, text[start: end]):
                    spans.append((start, kind - 1, end))
        out.append(spans)
    return out


def find_personal_data(docs: DataFrame, seed: int = 0, sample: int = SAMPLE) -> DataFrame:
    """For every document: doc_id and `spans` (kind, start, end, by_rule), by start and then kind.

    Positions are code points, the end exclusive. Spans of the tagger that
    overlap one of the rules are left out. Null and empty texts have none. The
    tagger is fitted to `sample` pieces of the documents at most, on the driver.
    """
    tagger = fit_tagger(training_pieces(docs, sample), seed)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                         T.StructField("by_rule", T.BooleanType())])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("spans", T.ArrayType(span))])
    as_arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = pc.fill_null(part.column("text"), "").to_pylist()
                marked = [k for k, t in enumerate(texts) if "@" in t or _DIGIT.search(t) or _AT.search(t)]
                found: list[list] = [[] for _ in texts]
                more = tagged_spans([texts[k] for k in marked], tagger) if tagger else [[] for _ in marked]
                for k, tagged in zip(marked, more):
                    own = rule_spans(texts[k])
                    added = [s for s in tagged if all(s[2] <= o[0] or o[2] <= s[0] for o in own)]
                    found[k] = [{"kind": KINDS[kind], "start": start, "end": end, "by_rule": rule}
                                for start, kind, end, rule in sorted([*((*s, True) for s in own), *((*s, False) for s in added)])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, as_arrow)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)

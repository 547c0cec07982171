"""Personal data in texts: fixed patterns, and a trained character tagger for what they miss.

The tagger learns from the patterns' own finds and from made-up numbers in the forms that
the patterns miss. It sees kinds of characters only, so it learns what a card number looks
like, and the check sum decides. Decoding runs over
overlapping windows; each window decides about its middle half, so the tags of a whole
text come from windows that saw both sides of every character. Every kind looked for has
a digit or an @, so windows without one need no decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.llm.number_forms import card_candidates, with_examples
from labourlens.llm.tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]
#: Characters of a window, and training windows at most.
WINDOW, TRAINING = 64, 3_000
#: Training steps of the tagger.
STEPS = 800
_HALF, _QUARTER = WINDOW // 2, WINDOW // 4
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_DIGITS, _GROUPS = re.compile(r"[0-9]*"), re.compile(r"[0-9]*(?:[\x20.-][0-9]+)*")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9]+(?:[\x20()./-]{1,3}[0-9]+)*")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, left to right: each @ with the local part before it and a domain with a dot after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    """12 to 19 digits with a right Luhn sum."""
    number = digits(text)
    if not 12 <= len(number) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(int(d) for d in number[::-2])) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def pattern_spans(text: str | None) -> list[Span]:
    """What the fixed patterns find, as (start, kind number, end), in order."""
    if not isinstance(text, str) or not _TELLING.search(text):
        return []
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if is_phone(m[0])]
    return sorted(found)


def windows(text: str) -> np.ndarray:
    """Starts of the windows to decode: those whose middle half lies near a digit or an @."""
    at = np.fromiter((m.start() for m in _TELLING.finditer(text)), np.int64)
    middle = np.unique(at // _HALF)
    return np.unique(np.concatenate([middle - 1, middle, middle + 1])) * _HALF - _QUARTER


def window_rows(text: str, starts: np.ndarray) -> np.ndarray:
    """The windows' characters as classes; beyond the text they read as white space."""
    classes = np.pad(char_classes(text), (WINDOW, 2 * WINDOW), constant_values=char_classes("\n")[0])
    return classes[np.clip(starts, -WINDOW, len(text))[:, None] + WINDOW + np.arange(WINDOW)]


def tagged_spans(text: str, starts: np.ndarray, tags: np.ndarray) -> Iterator[Span]:
    """Runs of one tag over the whole text, put together from each window's middle half."""
    run: Span | None = None
    for start, row in zip((starts + _QUARTER).tolist(), tags[:, _QUARTER : _QUARTER + _HALF].tolist(), strict=True):
        for at, tag in enumerate(row, start):
            if run and (tag != run[1] + 1 or at != run[2]):
                yield run
                run = None
            if tag and 0 <= at < len(text):
                run = (run[0] if run else at, tag - 1, at + 1)
    if run:
        yield run


def phones(text: str) -> Iterator[tuple[int, int]]:
    """Phone numbers in a text that holds only such; numbers side by side are told apart by equal numbers of parts."""
    for match in _NUMBERS.finditer(text):
        parts = [(match.start() + m.start(), match.start() + m.end()) for m in re.finditer(r"[^\x20]+", match[0])]
        for count in range(1, min(len(parts), 1 + len(digits(match[0])) // 9) + 1):
            size, rest = divmod(len(parts), count)
            found = [(parts[i][0], parts[i + size - 1][1]) for i in range(0, len(parts), size)] if not rest else []
            if found and all(is_phone(text[a:b]) for a, b in found):
                yield from found
                break


def confirmed(text: str, span: Span) -> list[Span]:
    """The parts of a tagged run that are data of its kind."""
    start, kind, end = span
    if kind > 1:
        # A number is taken whole, also where the run ends within it; a card with all its groups.
        number = _GROUPS if kind == KINDS.index("card") else _DIGITS
        start -= len(number.match(text[max(0, start - WINDOW) : start][::-1])[0])
        end += len(number.match(text[end : end + WINDOW])[0])
    part = text[start:end]
    if kind == 0:
        found = list(emails(part))
    elif kind == 1:
        found = [m.span() for m in _IP.finditer(part) if is_ip(m[0])]
    elif kind == 2:
        found = [(a, b) for a, b in card_candidates(part) if is_card(part[a:b])]
    else:
        found = list(phones(part))
    spans: list[Span] = []
    for a, b in ((start + a, start + b) for a, b in found):
        # Letters or digits that go on outside make it part of something else.
        apart = kind == 0 or not (text[max(0, a - 1) : a].isalnum() or text[b : b + 1].isalnum())
        if apart and all(b <= c or d <= a for c, _, d in spans):
            spans.append((a, kind, b))
    return spans


def all_spans(text: str | None, tagger: Tagger) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the tagger's additions; none of the latter overlaps another span."""
    base = pattern_spans(text)
    if not isinstance(text, str) or not _TELLING.search(text):
        return base, base
    starts = windows(text)
    spans = list(base)
    taken = np.zeros(len(text) + 1, bool)
    for a, _, b in base:
        taken[a:b] = True
    tags = np.concatenate([tagger.decode(window_rows(text, starts[i : i + 1024])) for i in range(0, len(starts), 1024)])
    for run in tagged_spans(text, starts, tags):
        for span in [] if taken[run[0] : run[2]].all() else confirmed(text, run):
            if not taken[span[0] : span[2]].any():
                spans.append(span)
                taken[span[0] : span[2]] = True
    return base, sorted(spans)


def training_tags(text: str) -> np.ndarray:
    """The tag of every character as far as it is known, with ``WINDOW`` characters before the text; -1 where it is not."""
    tags = np.zeros(len(text) + 3 * WINDOW, np.int8)
    for match in _NUMBERS.finditer(text):
        if is_phone(match[0]) and not match[0].isdigit():
            tags[match.start() + WINDOW : match.end() + WINDOW] = -1
    for match in _CARD.finditer(text):
        for a, b in card_candidates(match[0]) if len(match[0]) < WINDOW else ():
            tags[match.start() + a + WINDOW : match.start() + b + WINDOW] = KINDS.index("card") + 1
    for a, kind, b in pattern_spans(text):
        tags[a + WINDOW : b + WINDOW] = kind + 1
    return tags


def train_tagger(docs: DataFrame) -> Tagger:
    """A tagger trained on at most ``TRAINING`` windows around digits and @, chosen by hash from all texts."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                if not _TELLING.search(text):
                    continue
                tags = training_tags(text)
                starts = windows(text)
                for x, start in zip(window_rows(text, starts), starts.tolist(), strict=True):
                    at = min(max(start, -WINDOW), len(text)) + WINDOW
                    y = tags[at : at + WINDOW]
                    if y.min() >= 0:
                        rows.append((x.astype(np.int8).tobytes(), y.tobytes(), bool(y.any())))
            yield pd.DataFrame(rows, columns=["x", "y", "holds"]).astype({"holds": bool})

    cuts = docs.select("text").mapInPandas(cut, "x binary, y binary, holds boolean")
    # Windows without personal data are far more frequent, so they get a lower chance.
    turn = F.pmod(F.xxhash64("x", "y"), F.lit(1_000_000)) * F.when(F.col("holds"), 1).otherwise(3)
    chosen = cuts.distinct().orderBy(turn, "x", "y").limit(TRAINING).toPandas()
    tagger = Tagger(len(KINDS) + 1)
    if len(chosen):
        x, y = (np.frombuffer(b"".join(chosen[name]), np.int8).reshape(-1, WINDOW).astype(int) for name in ("x", "y"))
        tagger.fit(*with_examples(x, y), steps=STEPS)
    else:
        tagger.weights["bias"][0] = 20.0
    return tagger.compact()


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Personal data of every document: ``doc_id``, ``pattern_spans`` and ``spans``.

    ``docs`` needs ``doc_id`` and ``text``. Both results are text, ``kind:start:end``
    joined by commas, in code points with the end exclusive; ``spans`` also has what the
    tagger adds. Null and empty texts have none. One row is returned per input row.
    """
    tagger = tagger or train_tagger(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tuple(map(listed, all_spans(text, tagger))) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "pattern_spans": [x[0] for x in found], "spans": [x[1] for x in found]})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id long, pattern_spans string, spans string")


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    All other columns stay as they are, except ``n_chars``, which follows the text where it exists.
    """
    tagger = tagger or train_tagger(docs)

    def mask(text: str) -> str:
        parts, at = [], 0
        for a, kind, b in all_spans(text, tagger)[1]:
            if b > at:
                parts += [text[at : max(a, at)], f"<{KINDS[kind]}>"]
                at = b
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out

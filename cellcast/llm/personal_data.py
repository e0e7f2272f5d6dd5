"""Personal data in texts: fixed patterns, and a semi-Markov random field.

Mail and IP addresses, card and phone numbers in their usual forms are found
by patterns. A semi-Markov conditional random field adds unusual forms between
them: it scores whole candidate spans of one or more words by their shape, and a
dynamic programme picks the boundaries and kinds that score best together.
Its weights maximise the likelihood of the patterns' own finds in a bounded
sample, of phone numbers as they are written inside their countries, and of
dates, handles and other things that only look like personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.sources.shipping import ship_package

KINDS = ("email", "ip", "card", "phone")
#: The first group, where there is one, is set in real finds only. Runs that start like a find are passed
#: over whole, so that a very long word costs no more than its length.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++((\.[0-9]+)(\.[0-9]+)(\.[0-9]+))?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+([0-9][\x20().0-9-]+[0-9])"),
}
#: Invented phone numbers in the usual national forms, which no pattern finds for want of a plus sign.
NATIONAL_PHONES = (
    "06 12 34 56 78", "06.12.34.56.78", "06-12-34-56-78", "(499) 555-0123", "499-555-0123", "020 7946 0123", "07700 900123",
    "030 12345678", "0171 1234567", "06 1234 5678", "(11) 91234-5678", "090-1234-5678",
)
#: Invented mail addresses with letters that the pattern does not know.
INTERNATIONAL_MAILS = (
    "jörg@bücher.example", "елена@почта.example", "анна.п@пример.example", "zoë@naïve.example", "josé@español.example",
    "søren.7@århus.example",
)
#: Invented rows of a table, which hold as many digits but no personal data.
NUMBER_ROWS = (
    "12 34 56 78 90 11 22 33", "2019 2020 2021 2022 2023", "1200 1300 1450 1500 1600", "100 200 300 400 500 600 700",
    "1 9 8 4 2 0 0 3 7 5 6", "12345 23456 34567 45678", "0 12 0 34 56 0 78 90 10", "10 250 1100 35 4200 15",
    "2019 2020 2021 2022", "12.5 13.6 14.7 11.2 10.9", "2,301 4,512 3,201 1,204", "200 300 400 500", "12 34 56 78 90 11 22",
)
#: Invented things of other kinds that look alike: handles, dates, times, amounts, versions, book numbers.
LOOKALIKES = (
    "@someuser", "@some_user99", "12.04.1985", "04/12/1985", "1985-04-12", "2020-01-31 12:30:45", "12:30", "3.14159265",
    "1.234.567,89", "1,234,567,890", "v1.2.3", "10.5.3", "978-3-16-148410-0", "2019-2020", "1500000000", "0.5 0.25 0.125", "50%",
    "12.04.1985 13.05.1986", "room 101", "1985 12", "00012345", "@someuser @other", "2.1.3.4.5", "a1b2c3d4e5f6",
)
#: Digits and at signs in a span of several words; a card number has up to 19.
MOST_MARKS = 20
SAMPLE = 4000
#: How often each invented example counts, and how strongly weights are held near zero.
INVENTED_WEIGHT, PENALTY = 5.0, 0.05
_LEARNED = re.compile(r"(?s).{0,200}(?<![^ \t-\r])|.{0,200}\Z")
_SUSPECT = re.compile(r"(?<![^ \t-\r])(?:[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+[ \t-\r]*+)++")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every valid match, by start and then kind."""
    spans = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m[1] and _valid(kind, m[0])]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def span_features(span: str) -> tuple[str, ...]:
    """What a whole span looks like, as the same number of features for every span."""
    sizes = [len(group) for group in re.findall("[0-9]+", span)]
    digits = min(sum(sizes), MOST_MARKS + 1)
    marks = "".join(sorted(set(re.sub(r"[^\W_]+", "", span))))[:8]
    first = span[:1] if span[:1] in ("0", "+", "(") else "9" if span[:1].isdigit() else "a"
    mail = "@" in span and (re.fullmatch(r"[^\s@,;:()<>]+@[^\s@,;:()<>]+\.[^\W\d_]{2,}", span) is not None) + 1
    letters = re.search(r"[^\W\d_]", span) is not None
    checked = 14 <= digits <= 19 and luhn("".join(re.findall("[0-9]", span)))
    return (
        "bias", f"digits={digits} sum={checked}", f"digits={digits} first={first}", f"letters={letters} mail={int(mail)}",
        f"marks={marks} groups={min(len(sizes), 8)}", f"marks={marks} first={first}", f"last={sizes[-1:]} of {min(len(sizes), 8)}",
        f"form={first}{sizes[:MOST_MARKS]}",
    )


def candidates(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of words, and every span that may be personal data, by its end.

    A span is (first word, word after the last, start, end); marks that close
    a sentence stay outside.
    """
    words = [(m.start(), m.end()) for m in re.finditer(r"[^ \t-\r]+", text)]
    # Every suspect word holds a digit or an at sign, so these bound the words of a span.
    marks = [max(1, sum(c.isdigit() or c == "@" for c in text[start:end])) for start, end in words]
    first = held = 0
    spans = []
    for last, (begin, end) in enumerate(words):
        held += marks[last]
        while held > MOST_MARKS and first < last:
            held -= marks[first]
            first += 1
        stop = begin + len(text[begin:end].rstrip(".,;:!?#$%&*"))
        if stop > begin:
            spans += [(start, last + 1, words[start][0], stop) for start in range(first, last + 1)]
    return len(words), spans


def best_spans(text: str, weights: dict[str, float]) -> list[tuple[int, int, str]]:
    """The boundaries and kinds with the highest total score; words outside spans score 0."""
    n, spans = candidates(text)
    best: list[float] = [0.0] * (n + 1)
    back: list[tuple | None] = [None] * (n + 1)
    reached = 0
    for first, after, start, stop in spans:
        while reached < after:
            reached += 1
            best[reached] = best[reached - 1]
        features = span_features(text[start:stop])
        for kind in KINDS:
            score = best[first] + sum([weights.get(f"{kind} {f}", 0.0) for f in features])
            if score > best[after]:
                best[after], back[after] = score, (first, start, stop, kind)
    found, at = [], n
    while at:
        if back[at]:
            at, *span = back[at]
            found.append(tuple(span))
        else:
            at -= 1
    return found[::-1]


def fit_weights(samples: list[str], rounds: int = 150) -> dict[str, float]:
    """Weights under which the known spans of all examples are most likely, by gradient ascent.

    The likelihood compares the known spans of a text with all other ways to
    divide it, which sums from both ends of the text count together. Texts whose finds
    overlap or end inside words are left out.
    """
    examples = [(text, [(0, len(text), "phone")], INVENTED_WEIGHT) for text in NATIONAL_PHONES]
    examples += [(text, [(0, len(text), "email")], INVENTED_WEIGHT) for text in INTERNATIONAL_MAILS]
    examples += [(text, [], INVENTED_WEIGHT) for text in NUMBER_ROWS + LOOKALIKES]
    for text in samples:
        known = pattern_spans(text)
        if all(a[1] <= b[0] for a, b in zip(known, known[1:])):
            examples.append((text, known, 1.0))

    numbers: dict[str, int] = {}
    spans, features, kinds, counts, longest = [], [], [], [], 0
    for text, known, count in examples:
        n, found = candidates(text)
        wanted = {(start, end): KINDS.index(kind) for start, end, kind in known}
        if not wanted.keys() <= {(start, stop) for _, _, start, stop in found}:
            continue
        longest = max(longest, n)
        for first, after, start, stop in found:
            spans.append((len(counts), first, after))
            features.append([numbers.setdefault(f, len(numbers)) for f in span_features(text[start:stop])])
            kinds.append(wanted.get((start, stop), -1))
        counts.append(count)
    text_of, first, after = np.array(spans).T
    at, count = np.array(features), np.array(counts)[text_of][:, None]
    known = np.array(kinds)[:, None] == np.arange(len(KINDS))
    ending = [np.flatnonzero(after == i) for i in range(longest + 1)]
    starting = [np.flatnonzero(first == i) for i in range(longest + 1)]

    weights = np.zeros((len(numbers), len(KINDS)))
    squares = np.full_like(weights, 1e-8)
    for _ in range(rounds):
        scores = weights[at].sum(axis=1)
        total = np.logaddexp.reduce(scores, axis=1)
        before, behind = np.zeros((2, longest + 1, len(counts)))
        for i in range(1, longest + 1):
            some = ending[i]
            before[i] = before[i - 1]
            np.logaddexp.at(before[i], text_of[some], before[first[some], text_of[some]] + total[some])
        for i in range(longest - 1, -1, -1):
            some = starting[i]
            behind[i] = behind[i + 1]
            np.logaddexp.at(behind[i], text_of[some], behind[after[some], text_of[some]] + total[some])
        around = before[first, text_of] + behind[after, text_of] - before[longest, text_of]
        surplus = (known - np.exp(scores + around[:, None])) * count
        slope = -PENALTY * weights
        for kind in range(len(KINDS)):
            slope[:, kind] += np.bincount(at.ravel(), np.repeat(surplus[:, kind], at.shape[1]), len(numbers))
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return {f"{kind} {f}": float(weights[i, k]) for f, i in numbers.items() for k, kind in enumerate(KINDS)}


def suspects(text: str) -> Iterator[tuple[int, str]]:
    """Stretches of words with digits or an at sign, with their starts."""
    for m in _SUSPECT.finditer(text):
        yield m.start(), m[0]


def gaps(text: str, base: list[tuple[int, int, str]]) -> Iterator[tuple[int, str]]:
    """What the spans in ``base``, sorted by start, leave of each suspect stretch, with its start."""
    at = reached = 0
    for offset, part in suspects(text):
        stop = offset + len(part)
        while at < len(base) and base[at][0] < stop:
            start = max(offset, reached)
            if base[at][0] > start:
                yield start, text[start : base[at][0]]
            reached = max(reached, base[at][1])
            # Marks that only separate a find from the next word belong to neither.
            while reached < stop and text[reached] in ",;:|/":
                reached += 1
            at += 1
        if max(offset, reached) < stop:
            yield max(offset, reached), text[max(offset, reached) : stop]


def all_spans(text: str, weights: dict[str, float]) -> tuple[list, list]:
    """The patterns' spans, and those with the field's further ones."""
    if not re.search("[0-9@]", text):
        return [], []
    base = pattern_spans(text)
    more = []
    for offset, part in gaps(text, base):
        more += [(offset + start, offset + end, kind) for start, end, kind in best_spans(part, weights)]
    return base, sorted(base + more, key=lambda span: (span[0], KINDS.index(span[2])))


def learn_weights(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> dict[str, float]:
    """Weights from at most ``sample`` suspect stretches, the first in the order of their hash.

    Of a stretch over 200 characters, the words that end within them are learned from.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"part": [_LEARNED.match(p)[0] for t in frame.iloc[:, 0] if t for _, p in suspects(t)]}, dtype=object)

    parts = docs.select(text_col).where(F.col(text_col).rlike("[0-9@]")).mapInPandas(cut, "part string").distinct()
    rows = parts.orderBy(F.xxhash64("part"), "part").limit(sample).collect()
    return fit_weights([row["part"] for row in rows])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, arrays of (start, end, kind), and ``redacted``.

    Starts and ends count characters, ends exclusive. ``base_spans`` are the
    patterns' finds; ``spans`` also hold the field's. In ``redacted`` every
    span is replaced by its kind in angle brackets; a NULL text stays NULL
    there and has no spans. Repeated rows get equal results; existing columns
    of the three names are replaced.
    """
    ship_package(docs.sparkSession)
    weights = learn_weights(docs, text_col)
    spans = "array<struct<start:long,end:long,kind:string>>"

    @F.pandas_udf(f"base_spans {spans}, spans {spans}, redacted string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, every = all_spans(text or "", weights)
            parts, at = [], 0
            for start, end, kind in every:
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            as_rows = [[dict(zip(("start", "end", "kind"), span)) for span in found] for found in (base, every)]
            rows.append((*as_rows, "".join([*parts, text[at:]]) if parts else text))
        return pd.DataFrame(rows, columns=["base_spans", "spans", "redacted"])

    found = docs.drop("base_spans", "spans", "redacted").withColumn("_found", find(F.col(text_col)))
    return found.select("*", "_found.*").drop("_found")

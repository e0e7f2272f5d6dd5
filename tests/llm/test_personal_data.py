"""The random field for personal data, against brute force and on forms that it was not trained on.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import re

import pytest

from cellcast.llm import personal_data as pd

KNOWN = [f"+1 ({200 + i}) 555-{1000 + i}" for i in range(60)] + [f"a.b{i}@mail{i}.example.com" for i in range(60)]
KNOWN += [f"10.{i}.0.7" for i in range(60)] + [f"{1900 + i}" for i in range(60)] + [f"{i}.5" for i in range(60)]


@pytest.fixture(scope="module")
def weights():
    return pd.fit_weights(KNOWN)


def test_best_spans_equal_a_search_over_all_divisions(weights):
    def score(text, start, stop, kind):
        return sum(weights.get(f"{kind} {f}", 0.0) for f in pd.span_features(text[start:stop]))

    for text in ("06 12 34 56 78 2011", "@you 020 7946 0958, 12", "1 22 333 4444", "jörg@bücher.example 0171 9876543"):
        n, spans = pd.candidates(text)

        def best(at):
            if at == 0:
                return 0.0
            ends = [best(f) + score(text, start, stop, k) for f, a, start, stop in spans if a == at for k in pd.KINDS]
            return max([best(at - 1), *ends])

        assert sum(score(text, *span) for span in pd.best_spans(text, weights)) == pytest.approx(best(n))


def test_forms_not_trained_on(weights):
    personal = {
        "(020) 7946 0958": "phone", "01632 960 983": "phone", "01 98 76 54 32": "phone", "0171 9876543": "phone",
        "(212) 555-0188": "phone", "jürgen@löwe.example": "email", "ольга@школа.example": "email",
    }
    others = [
        "@anotheruser", "23.11.1979", "1979-11-23", "23/11/1979", "2016 2017 2018 2019", "v4.10.2", "15:45", "2.7182818",
        "978-0-306-40615-7", "31 41 59 26 53 58 97", "4,815,162,342", "1999", "4111111111111112",
    ]
    found = {text: [(text[a:b], kind) for a, b, kind in pd.all_spans(text, weights)[1]] for text in [*personal, *others]}
    assert {text: found[text] for text in personal} == {text: [(text, kind)] for text, kind in personal.items()}
    assert {text: found[text] for text in others} == {text: [] for text in others}


def test_pattern_finds_equal_plain_expressions():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    texts = ["a@b.c", "x a.b+c@d-e.f.g, @no a@b", "1.2.3.4.5 999.1.1.1 10.0.0.255", "+49 30 1234567 and +1 5", "", "é+33 (0)6 12 34 56 78."]
    for text in texts:
        want = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                parts = m[0].split(".")
                digits = sum(c.isdigit() for c in m[0])
                if kind == "email" or kind == "ip" and max(map(int, parts)) <= 255 or kind == "phone" and 10 <= digits <= 15:
                    want.append((m.start(), m.end(), kind))
        assert [s for s in pd.pattern_spans(text) if s[2] != "card"] == sorted(want)


def test_weights_without_samples_and_with_very_long_rows_of_numbers():
    weights = pd.fit_weights([])
    assert pd.all_spans("", weights) == ([], [])
    assert pd.all_spans("12 " * 20_000, weights)[0] == []

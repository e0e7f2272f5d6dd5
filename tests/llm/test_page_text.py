"""Main text of pages in layouts that name their parts in misleading ways, and the cut behind it."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from cellcast.llm.html_text import main_text, minimum_cut

# What a learned table says about containers at least; the other features are left to themselves here.
WEIGHTS = {"tag=1": 12.0, "tag=-1": -12.0, "names=1": 12.0, "names=-1": -12.0, "around=1": 2.0, "around=-1": -2.0}
ARTICLE = "<p>First line of the story.</p><p>And a second one.</p>"
FOOTER = "<footer>Imprint and contact</footer>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form action=x><nav>Menu</nav><article>{ARTICLE}</article>{FOOTER}</form>",
        f"<body class='page has-sidebar'><article>{ARTICLE}</article>{FOOTER}",
        f"<body><div class='post-with-ad'>{ARTICLE}</div>{FOOTER}",
        f"<body><div class='social-media-policy'><article>{ARTICLE}</article></div>{FOOTER}",
        f"<body><div class='articleBody'>{ARTICLE}</div><div class='siteFooter'>Imprint and contact</div>",
        f"<body><article>{ARTICLE}</article><form><p>Your name</p><input name=n></form>",
    ],
)
def test_article_stays_and_the_rest_goes(page):
    assert main_text(page, WEIGHTS) == "First line of the story. And a second one."


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(500):
        size = rng.randint(1, 9)
        scores = [rng.choice((-7, -3, -1.5, -1, 1, 2.5, 4, 9)) + rng.random() / 9 for _ in range(size)]
        edges = [(i - 1, i, 2.0) for i in range(1, size)] + [(rng.randrange(i), i, 1.0) for i in range(1, size) if rng.random() < 0.6]

        def cost(labels):
            own = sum(abs(score) for score, label in zip(scores, labels) if (score > 0) != label)
            return own + sum(weight for a, b, weight in edges if labels[a] != labels[b])

        assert cost(minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product((False, True), repeat=size))))


def test_long_page_takes_seconds():
    rows = "".join(f"<tr><td>row {i} value.</td><td><a href=x>link {i}</a></td></tr>" for i in range(8000))
    start = time.monotonic()
    main_text(f"<body><article>{ARTICLE}</article><table>{rows}</table>", WEIGHTS)
    assert time.monotonic() - start < 20

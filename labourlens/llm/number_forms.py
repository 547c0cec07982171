"""Forms in which phone, card and other numbers are written, and made-up examples of them.

A character tagger learns from these what fixed patterns miss: numbers side by side,
phone numbers without a plus sign, and other separators.
"""

from __future__ import annotations

import re

import numpy as np

from labourlens.llm.tagger import char_classes

NONE, CARD, PHONE = 0, 3, 4
#: How numbers are written, each # a digit; the tag is that of the whole number.
FORMS = {
    PHONE: (
        "(###) ###-####", "(###)###-####", "###-###-####", "###.###.####", "### ### ####", "#-###-###-####", "# (###) ###-####", "#### ######", "####/#######",
        "###/#######", "#### ### ####", "##### ######", "(####) ######", "## ## ## ## ##", "+## ### #######", "+# (###) ###-####", "+## ## ## ## ## ##", "+###########",
    ),
    CARD: ("################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####", "####-######-#####", "###############"),
    NONE: (
        "####-##-##", "##.##.####", "##/##/####", "####/##/##", "####-##-## ##:##:##", "####-##-## ##:##", "####-####", "#,###,###", "###,###.##", "#.###.###,##", "## ### ###",
        "##:##", "###", "####", "#####", "######", "#######", "########", "#########", "##########", "#.#.#", "##.##", "#### ####", "###-#-##-######-#",
    ),
}
#: Groups of digits that make up a card number.
CARD_GROUPS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3))
_GROUP = re.compile(r"[0-9]+")


def card_candidates(text: str) -> list[tuple[int, int]]:
    """Parts of a text that have the form of a card number, likeliest beginnings first."""
    groups = [m.span() for m in _GROUP.finditer(text)]
    found = [(0, a, b) for a, b in groups if 12 <= b - a <= 19]
    for form in CARD_GROUPS:
        for i in range(len(groups) - len(form) + 1):
            part = groups[i : i + len(form)]
            if all(b - a == n for (a, b), n in zip(part, form, strict=True)) and all(b[0] - a[1] == 1 for a, b in zip(part, part[1:], strict=False)):
                found.append((i % len(form), part[0][0], part[-1][1]))
    return [(a, b) for _, a, b in sorted(found)]


def with_examples(x: np.ndarray, y: np.ndarray, least: int = 3_000, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Training windows ``x`` with tags ``y``, and as many again with made-up numbers written into them.

    There are at least ``least`` of the latter, so that every form is learned from few texts too.
    """
    random = np.random.default_rng(seed)
    times = -(-least // len(x))
    x, y = np.tile(x, (times, 1)), np.tile(y, (times, 1))
    new_x, new_y = x.copy(), y.copy()
    length = x.shape[1]
    for row, tags in zip(new_x, new_y, strict=True):
        kind = int(random.choice([NONE, CARD, PHONE], p=[0.35, 0.25, 0.4]))
        text, marks, form = " ", [NONE], str(random.choice(FORMS[kind]))
        for i in range(random.choice([1, 2], p=[0.6, 0.4])):
            # Numbers side by side are often written alike.
            form = str(random.choice(FORMS[kind])) if i and random.random() < 0.4 else form
            text += form + str(random.choice([" ", ", ", ". ", "\n"], p=[0.7, 0.1, 0.1, 0.1]))
            marks += [kind] * len(form) + [NONE] * (len(text) - len(marks) - len(form))
        start = int(random.integers(0, length - len(text) + 1))
        end = start + len(text)
        # What is cut in two by the new text is no example of anything any more.
        for at, step in ((start - 1, -1), (end, 1)):
            while 0 <= at < length and tags[at]:
                row[at], tags[at] = char_classes("a")[0], NONE
                at += step
        row[start:end], tags[start:end] = char_classes(text.replace("#", "0")), marks
    return np.concatenate([x, new_x]), np.concatenate([y, new_y])

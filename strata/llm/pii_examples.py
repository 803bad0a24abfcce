"""Generate training examples for the PII tagger from an unannotated corpus.

Corpus passages are labelled with the regex patterns. Synthetic PII in many more formats, along with
non-PII numbers as hard negatives, is then inserted into text copied from those passages.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from strata.llm.pii_patterns import Span, find_pattern_spans
from strata.llm.tagger import TRAINING_CHARS, Example

# Placeholders: # is a digit, O an octet (0-255), X a hexadecimal group, W a word, T a top-level
# domain. Templates under None are hard negatives that resemble PII.
_VALUE_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W-W.T",
        "W+W@W.W.T",
        "W [at] W [dot] T",
        "W.W[at]W[dot]T",
        "W(at)W.T",
        "W.W (at) W (dot) T",
    ],
    "ip": [
        "O.O.O.O",
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "X:X:X:X:X:X:X:X",
        "X:X::X:X",
    ],
    "card": [
        "################",
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+#-###-###-####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(###) #### ####",
    ],
    None: [
        "####-##-##",
        "####-##-## ##:##:##",
        "##/##/####",
        "##.##.####",
        "####",
        "####-####",
        "(####)",
        "#.#",
        "#.##.#",
        "$#,###.##",
        "#,###,###,###",
        "##%",
        "+##",
        "##########",
        "#######",
        "###-#-##-######-#",
        "## ## ### # ##",
        'W = "XXXXXXXXXX"',
        "@W",
        "www.W.T/W",
        "W.W",
        "W at W",
    ],
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")
_LEADING_DELIMITERS = (" ", " ", " ", " ", "\n", ": ", " | ", ' "', " <")
_TRAILING_DELIMITERS = (
    " ",
    " ",
    " ",
    " ",
    "\n",
    ". ",
    ", ",
    ".\n",
    "!! ",
    '" ',
    "> ",
    "### ",
    "*** ",
    "; ",
)


def build_labelled_examples(
    passages: Sequence[str], count: int = 6000, seed: int = 0
) -> list[Example]:
    """Return the regex-labelled passages plus ``count`` short synthetic examples.

    The model cannot compute a check digit, so every card-shaped number is labelled as a card.
    """
    rng = Random(seed)
    corpus_examples = [
        Example(passage, find_pattern_spans(passage, verify_cards=False))
        for passage in passages
    ]
    filler_text = " ".join(re.sub(r"\S*[0-9@]\S*", "", passage) for passage in passages)
    words = re.findall("[A-Za-z]{2,12}", filler_text) + [
        _generate_random_word(rng) for _ in range(2000)
    ]
    filler_text += " ".join(words[-2000:])
    return corpus_examples + [
        _generate_synthetic_example(rng, filler_text, words) for _ in range(count)
    ]


def _generate_synthetic_example(
    rng: Random, filler_text: str, words: Sequence[str]
) -> Example:
    def sample_filler(length: int) -> str:
        start = rng.randrange(len(filler_text) - length)
        return (
            " " * length if rng.random() < 0.1 else filler_text[start : start + length]
        )

    text = sample_filler(rng.randrange(24)) + rng.choice(_LEADING_DELIMITERS)
    spans = []
    while True:
        kind = rng.choice([*_VALUE_TEMPLATES, None])
        value = _render_template(rng.choice(_VALUE_TEMPLATES[kind]), rng, words)
        if len(text) + len(value) >= TRAINING_CHARS:
            return Example(
                (text + sample_filler(TRAINING_CHARS))[:TRAINING_CHARS], spans
            )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        gap = (
            rng.choice(_TRAILING_DELIMITERS)
            + sample_filler(rng.randrange(24))
            + rng.choice(_LEADING_DELIMITERS)
        )
        text += value + (" " if rng.random() < 0.3 else gap)


def _render_template(template: str, rng: Random, words: Sequence[str]) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "X": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 10)))

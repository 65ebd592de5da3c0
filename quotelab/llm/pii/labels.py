"""Generate weakly supervised PII span labels for an unlabelled corpus.

Corpus passages are labelled with the regex patterns, and synthetic values are inserted between their words: PII,
including formats that the patterns miss, and non-PII hard negatives. Some differ only in the preceding keyword, such as
an API key and a checksum. The tagger therefore learns the corpus's ordinary text and how to use context, without any
real PII having to be collected.
"""

import itertools
import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.columns import or_empty, uniform
from quotelab.llm.examples import sample_bottom_k
from quotelab.llm.pii.patterns import Span, find_pattern_spans
from quotelab.llm.pii.training import EXAMPLE_CHARS
from quotelab.session import create_small_df

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"

# Template placeholders: 9 = digit, N = number up to 255, W = word, T = top-level domain, H = hexadecimal string,
# K = alphanumeric string, P = punctuation, S = whitespace.
PII_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W.N@W9.W.T",
        "W_W9@W-W.T",
        "W[at]W[dot]T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
    ],
    "ip": ["N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"],
    "card": [
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
    ],
    "secret": ["akiaK", "ghp_K", "sk-K", "sk_W_K"],
}
NON_PII_TEMPLATES = [
    *[
        "N",
        "9999",
        "999999",
        "9.9",
        "9.",
        "9.9.",
        "9.99.9",
        "N.99",
        "N,999,999",
        "N%",
        "$N",
        "(9999)",
        "[N]",
        "+N",
    ],
    *[
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99:99",
        "9999-9999",
        "N N N",
        "W9",
        "W-N",
        "999-9-99-999999-9",
    ],
    *["H", 'W = "H"', 'W = "H"', "https://W.T/W/N", "W.T", "@W", "(W)", "[W]"],
    *["P", "WP WP WP", "W P W P W", "WSW", "WWWW"],
]
SUFFIX_TEMPLATES = [" ", " ", " ", " ", "\n", ". ", ", ", "P ", "S"]
TOP_LEVEL_DOMAINS = ["com", "de", "edu", "es", "fr", "io", "net", "org"]


class AmbiguousTemplates(NamedTuple):
    """Templates (`forms`) that are PII after a `telling` keyword but not after a `harmless` one.

    `frames` are the format strings that combine a keyword and a value.
    """

    forms: list[str]
    telling: list[str]
    harmless: list[str]
    frames: list[str]


NON_PII_NUMBER_KEYWORDS = ["order", "invoice", "serial", "isbn", "ref", "id", "W", "W"]
NUMBER_CONTEXT_FORMATS = ["{} {}", "{}: {}", "{}. {}", "{}={}"]
AMBIGUOUS_TEMPLATES = {
    "card": AmbiguousTemplates(
        ["9" * 16, "9" * 15],
        ["card", "visa", "amex"],
        NON_PII_NUMBER_KEYWORDS,
        NUMBER_CONTEXT_FORMATS,
    ),
    "phone": AmbiguousTemplates(
        ["9" * 10, "9" * 11, "999 999 9999", "99999 999999"],
        ["phone", "tel", "call", "mobile", "fax"],
        NON_PII_NUMBER_KEYWORDS,
        NUMBER_CONTEXT_FORMATS,
    ),
    "secret": AmbiguousTemplates(
        ["H", "H", "K", "K", "K-K", "W99W9"],
        [
            "token",
            "W_token",
            "secret",
            "W_secret",
            "password",
            "W_password",
            "W_key",
            "Wkey",
            "W key",
            "bearer",
        ],
        [
            "commit",
            "hash",
            "sha1",
            "sha256",
            "md5",
            "checksum",
            "digest",
            "W_id",
            "etag",
            "W",
            "W",
            "W_W",
        ],
        [
            '{} = "{}"',
            '{} = "{}"',
            "{} = '{}'",
            '{}="{}"',
            '"{}": "{}"',
            "{}={}",
            "{}: {}",
            "{} {}",
            "{} is {}",
        ],
    ),
}


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))),
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "H": lambda: rng.randbytes(rng.choice([4, 16, 20, 20])).hex(),
        "K": lambda: "".join(
            rng.choices(
                string.ascii_letters + string.digits, k=rng.choice([12, 16, 24, 36])
            )
        ),
        "P": lambda: rng.choice(string.punctuation + "…")
        * rng.choice([1, 2, 3, 3, 12]),
        "S": lambda: rng.choice(" \n") * rng.randint(1, 30),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_synthetic_value(rng: random.Random) -> tuple[str, str, str, str | None]:
    """Return a random (prefix, value, suffix, kind) tuple. The kind is None for non-PII values."""
    if rng.random() < 0.6:
        kind = rng.choice([*PII_TEMPLATES, None, None, None])
        # Pick the keyword independently of the kind, so it doesn't outweigh an unambiguous format.
        keyword = rng.choice(
            [
                *AMBIGUOUS_TEMPLATES["card"].telling,
                *AMBIGUOUS_TEMPLATES["phone"].telling,
            ]
        )
        prefix = (
            rng.choice(NUMBER_CONTEXT_FORMATS).format(keyword, "")
            if rng.random() < 0.2
            else ""
        )
        return (
            prefix,
            _fill_template(rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), rng),
            "",
            kind,
        )
    kind = rng.choice([*AMBIGUOUS_TEMPLATES, "secret"])
    is_pii = rng.random() < 0.5
    templates, pii_keywords, non_pii_keywords, context_formats = AMBIGUOUS_TEMPLATES[
        kind
    ]
    prefix, _, suffix = rng.choice(context_formats).rpartition("{}")
    keyword = _fill_template(
        rng.choice(pii_keywords if is_pii else non_pii_keywords), rng
    )
    return (
        prefix.format(keyword),
        _fill_template(rng.choice(templates), rng),
        suffix,
        kind if is_pii else None,
    )


def build_labelled_passage(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert synthetic values between words, and return the text truncated to `EXAMPLE_CHARS` with its spans.

    Up to four values are inserted, so the tagger doesn't learn that values never occur close together.
    """
    text, spans, words = "", [], iter(re.findall(r"\S*\s+|\S+", passage))

    def append(segment: str, kind: str | None = None) -> None:
        nonlocal text
        segment_spans = (
            [Span(kind, 0, len(segment))] if kind else find_pattern_spans(segment)
        )
        spans.extend(
            Span(span.kind, len(text) + span.start, len(text) + span.end)
            for span in segment_spans
        )
        text += segment

    for _ in range(rng.randint(1, 4)):
        append("".join(itertools.islice(words, rng.randint(1 if text else 0, 4))))
        prefix, value, suffix, kind = _generate_synthetic_value(rng)
        if len(text + prefix + value) <= EXAMPLE_CHARS and not text[-1:].strip():
            append(prefix)
            append(value, kind)
            append(suffix + _fill_template(rng.choice(SUFFIX_TEMPLATES), rng))
    append("".join(words))
    return text[:EXAMPLE_CHARS], [span for span in spans if span.end <= EXAMPLE_CHARS]


def bootstrap_labels(
    docs: DataFrame, num_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Build a DataFrame of `num_examples` short texts and their `spans` from at most that many document passages.

    Passages are sampled by document hash, and are reused if the corpus is small or empty.
    """
    hashed_docs = docs.select(
        uniform(F.lit(seed), "doc_id", "text").alias("draw"),
        or_empty("text").alias("text"),
    )
    start = (
        uniform("draw") * F.greatest(F.length("text") - EXAMPLE_CHARS, F.lit(0))
    ).cast("int") + 1
    passages_df = hashed_docs.select(
        "draw",
        F.make_valid_utf8(F.substring("text", start, EXAMPLE_CHARS)).alias("passage"),
    )
    passages = [
        row["passage"] for row in sample_bottom_k(passages_df, num_examples).collect()
    ] or [""]
    rng = random.Random(seed)
    examples = (
        build_labelled_passage(passages[i % len(passages)], rng)
        for i in range(num_examples)
    )
    labelled_rows = ({"text": text, "spans": spans} for text, spans in examples)
    return create_small_df(
        docs.sparkSession, labelled_rows, f"text string, spans {SPANS_SCHEMA}"
    )

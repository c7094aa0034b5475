"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# For each synthetic language: its stopwords and the syllables used to generate all other words.
LANGUAGES = {
    "en": (
        "the of and to a in is that it for".split(),
        "th er on an re he in ed nd ha ing".split(),
    ),
    "de": (
        "der die und in den von zu das mit sich".split(),
        "en er ch sch ung ge ie st ä ver heit".split(),
    ),
    "fr": (
        "de la le et les des en un du une".split(),
        "é è ou eau ai ment oi ç tre eux ier".split(),
    ),
    "ru": (
        "и в не на я что он с как а".split(),
        "ст но то ен ов ни ра во ко ал ль".split(),
    ),
}


def words(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(seed, n_words=120, lang="en", line_words=40):
    rng = random.Random(seed)
    stopwords, syllables = LANGUAGES[lang]
    parts = []
    for position in range(1, n_words + 1):
        if rng.random() < 0.35:
            word = rng.choices(
                stopwords, [1 / rank for rank in range(1, len(stopwords) + 1)]
            )[0]
        else:
            word = "".join(rng.choices(syllables, k=rng.randint(3, 5)))
        parts.append(
            word
            + ("." if position % 13 == 0 else "")
            + ("\n" if position % line_words == 0 else " ")
        )
    return "".join(parts).strip()


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, parts = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(parts)), n_edits):
        parts[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(parts)


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Return documents covering nulls in every column, blank and very long texts, duplicate rows and ids, and extreme ids."""
    return [
        make_document(None, generate_text(901)),
        make_document(None, generate_text(901)),
        make_document(-(2**63), generate_text(902), None, None),
        make_document(2**63 - 1, generate_text(902).upper()),
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\r\x0b\x0c\n"),
        make_document(9004, "x" * 300_000),
        make_document(9005, generate_text(903, 120_000, line_words=30_000)),
        make_document(9006, generate_text(904)),
        make_document(9006, generate_text(904)),
        make_document(9007, generate_text(905)),
        make_document(9007, generate_text(906), "de", ""),
        make_document(9008, "no\u00a0break\u2028\x1c \x00 😀 <|> İ\r\n\ufeff"),
        (None, None, None, None, None),
    ]

"""Match lexicon terms against potentially obfuscated text."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence

import ahocorasick

# Maps each Latin letter to the digits, symbols, and Cyrillic and Greek letters substituted for it. The digit 1 can
# represent either i or l, so both letters are normalized to i.
HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еёε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lıіїӏι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "0оο",
    "p": "рρ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
HOMOGLYPH_TO_LATIN = {
    ord(homoglyph): letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Soft hyphen, zero-width spaces and joiners, and the byte order mark.
INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")
WORD_PATTERN = re.compile(r"\$?\w+(?:[@$]+\w+)*")
NUMBER_PATTERN = re.compile(r" \d+(?= )")

# A term ending in this character is matched as a word prefix.
WILDCARD = "*"


def normalize_text(text: str) -> str:
    """Return the words of ``text`` in canonical form, with one space around each. Numbers are replaced with ``#``."""
    cleaned = (
        INVISIBLE_CHAR_PATTERN.sub("", unicodedata.normalize("NFKC", text))
        .casefold()
        .replace("_", " ")
    )
    return NUMBER_PATTERN.sub(
        " #", " ".join(["", *WORD_PATTERN.findall(cleaned), ""])
    ).translate(HOMOGLYPH_TO_LATIN)


def fold_term(term: str) -> str:
    return normalize_text(term).strip() + WILDCARD * term.endswith(WILDCARD)


def count_words(normalized_text: str) -> int:
    return normalized_text.count(" ") - 1


class TermMatcher:
    """Matches normalized ``terms`` and ``exceptions`` in one pass over a text, using an Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := term.removesuffix(WILDCARD):
                pattern = f" {words} " if words == term else f" {words}"
                self.automaton.add_word(pattern, (term_index, len(pattern)))
        self.automaton.make_automaton()

    def hits(self, normalized_text: str) -> Counter:
        """Count matches in normalized text by term index, excluding those contained in an exception phrase."""
        matches = self.automaton.iter(normalized_text) if len(self.automaton) else ()
        term_counts, exception_end = Counter(), -1
        for _, negated_end, term_index in sorted(
            (end - length, -end, term_index) for end, (term_index, length) in matches
        ):
            if term_index is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                term_counts[term_index] += 1
        return term_counts

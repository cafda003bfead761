"""Match a weighted lexicon with an Aho-Corasick automaton, handling obfuscations such as homoglyphs and leetspeak."""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick

# Maps Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авсԁеһніјкморԛѕтухԝ" + "αβεηικνορτυχ" + "ıɑɡłøđ",
    "abcdehhijkmopqstyxw" + "abehikvoptux" + "iaglod",
)
# Leetspeak digits and symbols, and the letters they replace.
STAND_INS = "01345789@$!|"
STOOD_FOR = "oieastbgasii"

# '1' and '|' can mean either 'i' or 'l', so those two letters are treated as equivalent.
_SKELETON_TABLE = bytes.maketrans(f"{STAND_INS}l".encode(), f"{STOOD_FOR}i".encode())


class TextNormalizer(dict):
    """Normalizes case, width, accents and homoglyphs, drops invisible characters, and collapses whitespace."""

    def __call__(self, text: str) -> str:
        return " ".join(
            (text.lower() if text.isascii() else text.translate(self)).split()
        )

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(codepoint)).casefold()
        visible = "".join(
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        return self.setdefault(codepoint, visible.translate(_HOMOGLYPHS))


class TermMatcher:
    """Finds whole-word matches of terms and exception phrases in one pass over normalized text."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]) -> None:
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(weights.items(), key=lambda entry: entry[::-1])
        for phrase, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in exceptions),
        ]:
            pattern = _to_skeleton(self.fold(phrase))
            self._automaton.add_word(pattern, (len(pattern), phrase, weight))
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> Iterator[tuple[int, int, str, float]]:
        """Yield ``(start, end, term, weight)`` for each match in normalized text that is not inside an exception phrase."""
        exception_end = 0
        sorted_matches = sorted(
            self._whole_words(normalized), key=lambda hit: (hit[0], -hit[1])
        )
        for start, end, term, weight in sorted_matches:
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield start, end, term, weight

    def _whole_words(
        self, normalized: str
    ) -> Iterator[tuple[int, int, str, float | None]]:
        """Yield whole-word matches, skipping those made up only of digits.

        Word boundaries are checked on the text before leetspeak substitution, so that 'fool!' still matches.
        """
        for last_index, (length, phrase, weight) in (
            self._automaton.iter(_to_skeleton(normalized))
            if len(self._automaton)
            else ()
        ):
            start = last_index + 1 - length
            end = last_index + 1
            is_whole_word = not (
                normalized[start - 1 : start].isalnum()
                or normalized[end : end + 1].isalnum()
            )
            if is_whole_word and not normalized[start:end].isdigit():
                yield start, end, phrase, weight


def _to_skeleton(normalized: str) -> str:
    return normalized.encode().translate(_SKELETON_TABLE).decode()

"""Text statistics: word characters, symbols, repetition and the dominant script."""

import numpy as np

from meterlake.llm.support.lists import Lists, ranges
from meterlake.llm.support.texts import mix64, hash_windows

REPEAT_WINDOW_WORDS = 8
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# The Unicode blocks of each script's letters. Later entries take precedence.
SCRIPT_BLOCKS = {
    "other": [(0x0530, 0x1CFF), (0xA000, 0xABFF)],
    "latin": [(0x0041, 0x005A), (0x0061, 0x007A), (0x00C0, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
}
_SCRIPTS = list(SCRIPT_BLOCKS)
_SPACE, _SYMBOL, _REST = range(len(_SCRIPTS), len(_SCRIPTS) + 3)


class CharacterClassCounter:
    """Counts a text's code points by class: each script, whitespace, symbols and the rest."""

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _REST, np.uint8)
        for script_id, script_blocks in enumerate(SCRIPT_BLOCKS.values()):
            for first, last in script_blocks:
                self._kinds[first : last + 1] = script_id
        self._kinds[list(map(ord, WHITE_SPACE))] = _SPACE
        self._kinds[list(map(ord, SYMBOLS))] = _SYMBOL

    def __call__(self, text: str) -> dict[str, int | str]:
        """Return ``word_chars``, ``n_symbols`` and the dominant ``script`` (Latin if none)."""
        char_classes = self._kinds.take(np.frombuffer(text.encode("utf-32-le"), "<i4"))
        counts = np.bincount(char_classes, minlength=_REST + 1).tolist()
        max_script_count = max(counts[:_SPACE])
        return {
            "word_chars": len(text) - counts[_SPACE],
            "n_symbols": counts[_SYMBOL],
            "script": (
                _SCRIPTS[counts.index(max_script_count)]
                if max_script_count
                else "latin"
            ),
        }


def count_duplicate_lines(text: str) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def count_duplicate_ngram_words(words: Lists) -> np.ndarray:
    """Count the words in each text that are covered by an 8-gram repeated within that text."""
    # Salt the hashes with the text index so that one sort finds the duplicates within every text.
    salted = mix64(words.owners() << 32 | words.values)
    ngrams = hash_windows(Lists(salted, words.offsets), REPEAT_WINDOW_WORDS)
    order = np.argsort(ngrams.values)
    sorted_hashes = ngrams.values[order]
    matches = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    duplicate_indices = np.union1d(order[matches], order[matches + 1])

    text_indices = np.searchsorted(ngrams.offsets, duplicate_indices, "right") - 1
    starts = (
        duplicate_indices - ngrams.offsets[text_indices] + words.offsets[text_indices]
    )
    covered = np.zeros(len(words.values), bool)
    covered[ranges(starts, np.full(len(starts), REPEAT_WINDOW_WORDS))] = True
    return words.sums(covered)

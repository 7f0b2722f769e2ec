"""Line-first cleaning of documents.

Rules look at one line at a time.  Lines that break a rule are removed, and a document is
rejected when too much of its text went with them:

- navigation: menu separators (``|``, ``»``, ...) between the words, as in link bars;
- punctuation: a long line without any sentence mark, or one in which symbols or runs of
  exclamation marks crowd the words;
- boilerplate: notices that belong to the site and not to the text (cookies, rights).

Counts over the whole document (words, symbols, repeated lines and phrases) come with the
verdict.  Null and empty text has no words and fails the basic length rule.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from waymark.llm.words import map_texts

SYMBOLS = b"#*$%&|<>"
MENU_MARKS = re.compile("[|»›·•>]")
SENTENCE_MARKS = re.compile(r"[.!?…:;,。！？]")
SHOUTS = re.compile(r"[!?]{2}|[#*$%&]{2}")
BOILERPLATE = re.compile(
    r"cookie|all rights reserved|privacy policy|terms of (?:use|service)|sign up|log ?in\b"
    r"|subscribe|click here|javascript", re.IGNORECASE)

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, removed_words bigint, clean_text string")


def broken_rule(line: str, n_words: int) -> str | None:
    """Name of the first rule the line breaks; None for a good line."""
    if n_words >= 3 and 3 * len(MENU_MARKS.findall(line)) >= n_words:
        return "navigation"
    if n_words >= 12 and not SENTENCE_MARKS.search(line):
        return "punctuation"
    if n_words >= 3 and 3 * len(SHOUTS.findall(line)) >= n_words:
        return "punctuation"
    if n_words <= 25 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice, first one included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0  # end: first word not yet counted
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def clean_lines(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5,
                max_removed_share: float = 0.5, keep_text: bool = True) -> DataFrame:
    """One row per document with its counts, verdict and cleaned text.

    ``base_failed``: fewer than ``min_words`` words, or repeated phrases cover more than
    ``max_repeat_share`` of them.  ``kept``: not that, and at most ``max_removed_share`` of
    the words stood in removed lines.  ``clean_text`` is null unless ``keep_text``."""

    def measure(pairs: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
        for doc_id, data in pairs:
            words = data.split()
            text = data.decode("utf-8", "replace")
            seen: set[bytes] = set()
            repeats = removed = 0
            good = []
            for line in data.split(b"\n"):
                if n := len(line.split()):
                    repeats += line in seen
                    seen.add(line)
                    if broken_rule(plain := line.decode("utf-8", "replace"), n):
                        removed += n
                    elif keep_text:
                        good.append(plain)
            n_words, covered = len(words), repeated_words(words)
            failed = n_words < min_words or covered > max_repeat_share * n_words
            yield (doc_id, n_words, len(text) - sum(map(text.count, " \t\n\v\f\r")),
                   len(data) - len(data.translate(None, SYMBOLS)), repeats, covered, failed,
                   not failed and removed <= max_removed_share * n_words, removed,
                   "\n".join(good) if keep_text else None)

    return map_texts(docs, measure, SCHEMA)

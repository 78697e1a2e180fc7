"""Quality rules applied line by line before the document is judged.

Each line is checked for layout noise, navigation, shouting, repetition and
boilerplate. Short lines that follow each other are judged together, so headings
and verse stay while menus go. Failing lines are removed; a document that loses too large a share
of its words is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; they fail a line of at most ``LineRules.boilerplate_words`` words.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept cookies|subscribe to our|"
    r"click here|sign up|log in|back to top|share this|enable javascript",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the final verdict."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbol_words: float = 0.4
    max_separator_words: float = 0.2
    max_exclaimed_words: float = 0.4
    max_upper_letters: float = 0.7
    min_distinct_words: float = 0.25
    boilerplate_words: int = 12
    short_line: int = 8
    menu_lines: int = 5
    menu_words: int = 3
    max_lost_words: float = 0.3


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost_words long, base_failed boolean, kept boolean"


def failed_rule(line: str, words: list[bytes], rules: LineRules) -> str | None:
    """The first rule the line breaks, or None. ``words`` are the line's words in UTF-8."""
    n = len(words)
    if n <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    separators = words.count(b"|")
    if separators > rules.max_separator_words * n and (separators > 1 or n >= rules.short_line):
        return "navigation"
    if n < rules.short_line:
        return None
    if sum(map(line.count, SYMBOLS)) > rules.max_symbol_words * n:
        return "symbols"
    if line.count("!") > rules.max_exclaimed_words * n:
        return "exclamation"
    if len(set(words)) < rules.min_distinct_words * min(n, 200):
        return "repetition"
    if line != line.lower():
        upper = sum(map(str.isupper, line))
        if upper > rules.max_upper_letters * sum(map(str.isalpha, line)):
            return "shouting"
    return None


def _is_menu(lines: list[tuple[str, list[bytes]]], rules: LineRules) -> bool:
    """Whether successive lines look like one link each: few words and no punctuation at the end."""
    return len(lines) >= rules.menu_lines and all(len(words) <= rules.menu_words and words[-1][-1:] not in b".,;:!?" for _, words in lines)


def judged_lines(text: str, rules: LineRules) -> Iterator[tuple[str, int, bool]]:
    """(line, words, whether it fails) for each line in order.

    Short lines without a blank or longer line between them also fail if, read as one line, they break a rule.
    """
    run: list[tuple[str, list[bytes]]] = []

    def close() -> Iterator[tuple[str, int, bool]]:
        together = len(run) > 1 and (
            _is_menu(run, rules) or failed_rule(" ".join(line for line, _ in run), [w for _, words in run for w in words], rules) not in (None, "boilerplate")
        )
        for line, words in run:
            yield line, len(words), together or failed_rule(line, words, rules) is not None
        run.clear()

    for line in text.split("\n"):
        words = line.encode("utf-8", "surrogatepass").split()
        if 0 < len(words) < rules.short_line:
            run.append((line, words))
            continue
        yield from close()
        yield line, len(words), bool(words) and failed_rule(line, words, rules) is not None
    yield from close()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {window for window, n in Counter(windows).items() if n > 1}
    covered, total = 0, 0
    for i, window in enumerate(windows):
        if window in often:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: str | None, rules: LineRules) -> tuple:
    """The values of MEASURES for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    repeats = repeated_words(words)
    seen: set[str] = set()
    duplicates = lost = 0
    for line, size, fails in judged_lines(text, rules):
        if not size:
            continue
        again = line in seen
        seen.add(line)
        duplicates += again
        if again or fails:
            lost += size
    base_failed = n < rules.min_words or 100 * repeats > rules.max_repeated_percent * n
    return (
        n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), duplicates, repeats, lost,
        base_failed, not base_failed and lost <= rules.max_lost_words * n,
    )


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Measure and judge every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_words
    (words of removed lines), base_failed (too short or too repetitive) and kept. Words are
    separated by ASCII white space. A null or blank text has no words and fails. Every row is
    judged on its own, so repeated rows and ids give repeated results.
    """
    columns = [part.split()[0] for part in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text, rules) for text in texts], columns=columns)

    return docs.select(F.col(id_col).alias("doc_id"), judged(F.col(text_col)).alias("m")).select("doc_id", "m.*")


def clean_lines(text: str | None, rules: LineRules = LineRules()) -> str:
    """The text without the lines that ``judge_lines`` removes; blank lines stay."""
    kept, seen = [], set()
    for line, size, fails in judged_lines(text or "", rules):
        if not size or (line not in seen and not fails):
            kept.append(line)
        if size:
            seen.add(line)
    return "\n".join(kept)

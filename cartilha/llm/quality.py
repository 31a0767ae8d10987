"""Line-level text cleaning: remove non-prose lines, then flag documents that lose too much text.

Every rule is a row-level expression, so cleaning needs no shuffle and no Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.corpus import null_to_empty, nest_row, read_table, unnest_row
from cartilha.llm.expressions import let, evaluate_once, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|[:;]\s*$"""
NOISY_PUNCTUATION_PATTERN = r"[!?#*$%&|<>=~^{}\\]"
MENU_SEPARATOR_PATTERN = r"[|•·›]"

# Navigation labels, matched only when they make up the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "read more",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "contact us",
    "about us",
    "share",
    "print",
    "sitemap",
    "skip to content",
    "skip to main content",
)

# Phrases commonly found in footers, banners and templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
    "click here",
    "follow us on",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "todos os direitos reservados",
)


@dataclass(frozen=True)
class LineRules:
    """Rules for removing lines, and the maximum fraction of text a document may lose.

    - `navigation`: a standalone menu entry, or a list of at least three entries that average at
      most `menu_entry_chars` characters.
    - `boilerplate`: a line of at most `boilerplate_chars` characters containing a boilerplate
      phrase. In longer lines the phrase is treated as part of the prose.
    - `punctuation`: the line has no sentence ending, or its noisy punctuation ratio exceeds
      `max_noise`.
    """

    menu_entry_chars: int = 30
    boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise: float = 0.15
    max_loss: float = 0.4

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes."""
        line_length = F.length(line)
        separator_count = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN))
        is_menu_list = (separator_count >= 2) & (
            line_length / (separator_count + 1) <= self.menu_entry_chars
        )
        is_menu_entry = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_ENTRIES)})\W*+$")
        phrases = F.lit(list(self.boilerplate_phrases)).cast("array<string>")
        has_boilerplate = let(
            F.lower(line), lambda lower: F.exists(phrases, lambda p: lower.contains(p))
        )
        is_noisy = (
            F.regexp_count(line, F.lit(NOISY_PUNCTUATION_PATTERN))
            > self.max_noise * line_length
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
            .when(is_menu_entry | is_menu_list, "navigation")
            .when(
                (line_length <= self.boilerplate_chars) & has_boilerplate, "boilerplate"
            )
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text: str = "text"
) -> DataFrame:
    """Add the text with failing lines removed, and flag whether to keep each document.

    Adds `clean_text`, `removed_lines` (zero-based line number and violated rule), `lost_share`
    (fraction of characters removed, excluding newlines) and `kept`. Blank lines are preserved. A
    document is kept if it loses at most `rules.max_loss` and at least one word remains, so null
    and empty texts are never kept.
    """

    def evaluate_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line.alias("text"),
            line_number.alias("number"),
            rules.broken_by(line).alias("rule"),
        )

    def count_chars(lines: Column) -> Column:
        return total(F.transform(lines, lambda line: F.length(line["text"])))

    lines = F.col("lines")
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    cleaned_df = nest_row(
        docs,
        lines=evaluate_once(
            F.transform(F.split(null_to_empty(text), "\n"), evaluate_line)
        ),
    ).select(
        "row",
        F.array_join(passed_lines["text"], "\n").alias("clean_text"),
        F.transform(failed_lines, lambda line: line.dropFields("text")).alias(
            "removed_lines"
        ),
        (count_chars(failed_lines) / F.greatest(count_chars(lines), F.lit(1))).alias(
            "lost_share"
        ),
    )
    should_keep = (F.col("lost_share") <= rules.max_loss) & F.col("clean_text").rlike(
        WORD_PATTERN
    )
    return unnest_row(
        cleaned_df, "clean_text", "removed_lines", "lost_share", kept=should_keep
    )


def with_text_statistics(
    docs: DataFrame, window: int = 5, text: str = "text"
) -> DataFrame:
    """Add text statistics for each document. All counts are 0 for null or empty text.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` (words covered by a repeated n-gram
    of `window` words, including its first occurrence).
    """
    text_col, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text_col, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_words_in_repeated_windows(words, window),
    }
    tokenized_df = nest_row(docs, text=null_to_empty(text)).withColumn(
        "words", evaluate_once(F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0))
    )
    return unnest_row(
        tokenized_df, **{name: count.cast("long") for name, count in counts.items()}
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_windows(words: Column, window: int) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) rather than O(n^2).
    Windows are compared by hash first, and by their words only when the hashes match.
    """

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(window))
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(window))

        return total(F.transform(starts, count_new_words))

    def count_repeated_words(hashes: Column) -> Column:
        packed_hashes = F.transform(
            hashes, lambda window_hash, start: F.shiftleft(window_hash, 32) + start
        )
        candidates = _keep_duplicates(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        )
        windows = F.transform(
            candidates, lambda packed: build_window(packed.bitwiseAND(2**32 - 1))
        )
        starts = F.sort_array(_keep_duplicates(windows, lambda w: w["words"])["start"])
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > window, let(_window_hashes(words, window), count_repeated_words)
    ).otherwise(0)


def _window_hashes(words: Column, window: int) -> Column:
    """Hash each sliding window by combining two shorter windows, hashing each word only once."""
    if window == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = window // 2

    def combine_hashes(hashes: Column) -> Column:
        halves = (
            F.slice(hashes, offset + 1, F.size(hashes) - step) for offset in (0, step)
        )
        return F.zip_with(
            *halves, lambda left, right: F.shiftleft(left, window).bitwiseXOR(right)
        )

    return let(_window_hashes(words, window - step), combine_hashes)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by that key first."""

    def filter_sorted_items(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), filter_sorted_items)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document quality based on length, repetition and text lost to line cleaning."""
    docs = clean_lines(with_text_statistics(read_table(spark, data_dir, "documents")))
    word_count = F.col("n_words")
    is_short_or_repetitive = (word_count < 10) | (
        100 * F.col("n_repeat_words") > 20 * word_count
    )
    return docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        is_short_or_repetitive.alias("base_failed"),
        (~is_short_or_repetitive & F.col("kept")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )

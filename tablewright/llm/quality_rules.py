"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import with_pushdown_barrier, bind_once, safe_divide
from tablewright.llm.texts import WORD_CHAR_PATTERN, sanitize_text, with_struct_fields

REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are from have
    der die das und zu den von mit ist nicht ein eine sich auf für des dem als
    le la les de et un une du en que qui est dans pour pas sur au par avec
    el los las y del se por con para no es una su al
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring ``count``, optionally divided by ``per``, to be within inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    lowest: float = float("-inf")
    highest: float = float("inf")

    def fails(self, counts: Column) -> Column:
        value = (
            safe_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return ~value.between(self.lowest, self.highest)


RULES = (
    QualityRule("length", "n_words", lowest=20),
    QualityRule("word_length", "word_chars", "n_words", lowest=2, highest=12),
    QualityRule("symbols", "n_symbols", "n_words", highest=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", highest=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", lowest=0.03),
    QualityRule("repeated_words", "n_repeat_words", "n_words", highest=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", highest=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", highest=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", "n_lines", highest=0.3),
)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting the n-grams keeps this O(n log n)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = F.array_size(F.array_distinct(ngrams)) == F.array_size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(F.sort_array(indexed), find_duplicate_starts),
                count_covered_words,
            )
        )

    starts = F.sequence(F.lit(1), F.array_size(words) - (REPEAT_WINDOW - 1))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return F.when(
        F.array_size(words) > REPEAT_WINDOW, bind_once(ngrams, count_repeated_words)
    ).otherwise(0)


def _compute_text_counts(parsed: Column, stop_words: Collection[str]) -> Column:
    text = parsed["text"]
    words = parsed["words"]
    lines = parsed["lines"]

    def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter(values, predicate))

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.array_size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": count_matching(
            words, lambda word: word.isin(stop_word_variants)
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.array_size(lines),
        "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching(
            lines,
            lambda line: F.left(F.ltrim(line), F.lit(1)).isin("•", "‣", "◦", "-", "*"),
        ),
        "n_cut_off_lines": count_matching(
            lines,
            lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"),
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the count columns used by the rules, ``failed_rules`` (rule names) and ``kept`` (true if none failed).

    Words are split on ASCII whitespace and blank lines are ignored. Texts are never truncated. Null or empty text
    has counts of 0, and a ratio with a zero denominator is 0. Bounds are inclusive. Rows are evaluated
    independently without a shuffle, so duplicates get the same result and empty input stays empty.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.fails(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.array_compact(rule_names)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.array_size(failed_rules) == 0
        )

    clean_text = sanitize_text(text)
    words = F.regexp_extract_all(clean_text, F.lit(f"{WORD_CHAR_PATTERN}+"), 0)
    lines = F.filter(
        F.split(clean_text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN)
    )
    parsed = F.struct(
        clean_text.alias("text"), words.alias("words"), lines.alias("lines")
    )
    return with_struct_fields(
        docs,
        with_pushdown_barrier(
            bind_once(
                bind_once(parsed, lambda col: _compute_text_counts(col, stop_words)),
                evaluate_rules,
            )
        ),
    )

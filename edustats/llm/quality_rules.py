"""Document quality rules, compiled into one projection of built-in functions.

``measures`` turns a text into counts and ratios of its length, symbols, stop
words and lines. A rule is a row of a threshold table: a measure with a least
and a most value. ``apply_rules`` compiles the table into one expression, so
Spark reads a text once and nothing is shuffled.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by", "this", "be",
    "der", "die", "das", "und", "von", "zu", "mit", "den", "ist", "ein", "eine", "nicht", "im", "dem", "auf", "sich", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "que", "qui", "est", "pour", "dans", "par", "au", "sur",
    "el", "los", "las", "y", "del", "se", "con", "por", "una", "para", "es", "no", "su", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """A document passes if its measure lies within [least, most]; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Every document must pass these to be considered at all.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_share", most=0.5),
)

#: Signs of running prose.
PROSE_RULES = (
    Rule("mean_word_chars", least=3, most=10),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.01),
    Rule("dup_line_share", most=0.5),
)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
            "repeat_word_share", "mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share")


def measures(text: Column) -> Column:
    """All ``MEASURES`` of a text as one struct; a NULL text counts as an empty one.

    n_words, word_chars (characters in words), n_symbols (characters of
    ``SYMBOLS``), n_lines (lines with a word), n_dup_lines (of these, the lines
    equal to an earlier one), n_repeat_words (words that lie in a window of three
    words found at least twice in the text), n_stop_words, and ratios of these.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(body, SPACE + "+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(split: Column) -> Column:
        words, lines = split["words"], split["lines"]
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.regexp_replace(body, SPACE + "+", "")),
            "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(F.length(F.bin(F.size(words))), lambda bits: _repeated_words(words, bits)),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in found.items()))

    def ratios(count: Column) -> Column:
        per = lambda part, whole: count[part] / F.greatest(count[whole], F.lit(1))
        return F.struct(*(count[name].alias(name) for name in MEASURES[:7]),
                        per("n_repeat_words", "n_words").alias("repeat_word_share"),
                        per("word_chars", "n_words").alias("mean_word_chars"),
                        per("n_symbols", "n_words").alias("symbols_per_word"),
                        per("n_stop_words", "n_words").alias("stop_word_share"),
                        per("n_dup_lines", "n_lines").alias("dup_line_share"))

    return _let(_let(F.struct(words.alias("words"), lines.alias("lines")), counts), ratios)


def _repeated_words(words: Column, bits: Column) -> Column:
    """Number of words covered by windows of ``WINDOW`` words that occur at least twice.

    Each window is one long: a hash above, its position in the lower ``bits``.
    Sorted, equal windows stand side by side, so the text costs a sort and not
    a comparison of all windows. The hash has all bits that the position leaves
    free.
    """
    shift = lambda name, value: F.call_function(name, value, bits)
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda _, i: shift("shiftleft", F.xxhash64(*(F.get(words, i + j) for j in range(WINDOW)))).bitwiseOR(i))

    def positions(ordered: Column) -> Column:
        same = lambda x, other: shift("shiftright", x.bitwiseXOR(F.coalesce(other, F.bitwise_not(x)))) == 0
        twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))
        return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1)))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(_let(F.sort_array(windows), positions), covered)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passes(measured: Column, rules: tuple[Rule, ...]) -> Column:
    """The conjunction of a threshold table over a struct of measures."""
    kept = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            kept = kept & (measured[rule.measure] >= rule.least)
        if rule.most is not None:
            kept = kept & (measured[rule.measure] <= rule.most)
    return kept


def apply_rules(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, prose: tuple[Rule, ...] = PROSE_RULES,
                text: str = "text") -> DataFrame:
    """Append a struct ``quality`` to every document: the measures, base_failed and kept.

    Every row gets a verdict, repeated rows one each; an empty or NULL text
    fails the base rules. A column named quality is replaced. The struct is one
    expression, so a filter on the verdict reads each text once as well.
    """
    def judged(measured: Column) -> Column:
        sound = passes(measured, base)
        return F.struct(*(measured[name].alias(name) for name in MEASURES), (~sound).alias("base_failed"),
                        (sound & passes(measured, prose)).alias("kept"))

    return docs.withColumn("quality", _let(measures(F.col(text)), judged))

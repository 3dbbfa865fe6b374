"""Quality filtering by weak supervision, with built-in functions only.

Each rule votes good or bad, or abstains. A label model estimates each rule's accuracy from their agreement,
and documents are filtered on the posterior probability, so one failed rule does not drop a good document.
The rules use no word lists and apply to any language with space-delimited words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import with_pushdown_barrier
from plumbline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from plumbline.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Letters with an optional leading capital, plus the punctuation normally found within and around words in prose.
PROSE_WORD_PATTERN = r"""[\p{Ps}\p{Pi}"'¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*[\p{Pe}\p{Pf}"']?[.,;:!?]?[\p{Pe}\p{Pf}"']?"""
# Looks ahead for a word of at most three characters, as a proxy for function words.
SHORT_WORD_LOOKAHEAD = "(?![^ ]{4})"
# Enough bits for any array index.
POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes bad or good by SQL conditions on :func:`compute_text_statistics` columns."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote. It abstains if neither condition holds, and votes bad if both do."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule(
        "prose_words",
        bad="n_prose_words < 0.65 * n_words",
        good="n_prose_words > 0.85 * n_words",
    ),
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    QualityRule(
        "function_words",
        bad="n_short_words < 0.05 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    QualityRule("capitals", bad="n_capitals > 0.4 * n_letters"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    QualityRule("sentences", bad="100 * n_stops < n_words OR n_stops > 0.5 * n_words"),
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text counts, splitting words on ASCII whitespace and treating null as empty.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words
    inside word trigrams that occur more than once, including the first occurrence.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    tokenized = docs.select(
        "doc_id", text.alias("text"), with_pushdown_barrier(parts).alias("parts")
    ).select("*", "parts.*")
    normalized_text = F.concat(F.lit(" "), F.array_join("words", " "))
    derived = F.struct(
        normalized_text.alias("spaced"),
        _sorted_trigram_keys(F.col("words")).alias("keys"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("derived.spaced")
        - F.greatest(F.size("words"), F.lit(1)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_prose_words": F.regexp_count(
            "derived.spaced", F.lit(f" {PROSE_WORD_PATTERN}(?![^ ])")
        ),
        "n_short_words": F.regexp_count(
            "derived.spaced",
            F.lit(f" {SHORT_WORD_LOOKAHEAD}{PROSE_WORD_PATTERN}(?![^ ])"),
        ),
        "n_letters": F.length(F.regexp_replace("text", r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_stops": F.regexp_count("text", F.lit(r"[.!?]+")),
    }
    return (
        tokenized.withColumn("derived", with_pushdown_barrier(derived))
        .withColumn(
            "windows",
            with_pushdown_barrier(
                _find_candidate_trigrams(F.col("words"), F.col("derived.keys"))
            ),
        )
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def assess_quality(
    docs: DataFrame,
    *,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> tuple[DataFrame, LabelModel]:
    """Return the statistics and filter decision for each input row, along with the fitted label model.

    ``base_failed`` flags texts too short or too repetitive to assess; these are never ``kept`` and are excluded
    from model fitting. The others are kept if ``p_good``, the posterior given their ``votes``, is at least
    ``min_probability``. Null and empty texts fail the base check. Null and duplicate ids pass through, duplicate
    rows count each time, and other columns are ignored.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    with_votes = materialize(compute_text_statistics(docs)).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "votes": F.array(*map(QualityRule.vote, rules)),
        }
    )
    model = LabelModel.fit(
        with_votes.filter("NOT base_failed"), F.col("votes"), len(rules)
    )
    p_good = model.posterior(F.col("votes"))
    return (
        with_votes.withColumns(
            {
                "kept": ~F.col("base_failed") & (p_good >= min_probability),
                "p_good": p_good,
            }
        ),
        model,
    )


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys: hash in the high bits, position in the low. Integers sort far faster than text."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def pack_key(first_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(first_word, words[pos + 1], words[pos + 2]), POSITION_BITS
        ).bitwiseOR(pos)

    return F.sort_array(F.transform(first_words, pack_key))


def _find_candidate_trigrams(words: Column, keys: Column) -> Column:
    """Return the text and position of trigrams with a non-unique hash, sorted so that duplicates are adjacent."""

    def has_duplicate_hash(key: Column, i: Column) -> Column:
        matches_prev, matches_next = (
            F.shiftright(key.bitwiseXOR(F.get(keys, i + step)), POSITION_BITS) == 0
            for step in (-1, 1)
        )
        return matches_prev | matches_next

    def to_trigram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        phrase = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(phrase.alias("phrase"), pos.alias("place"))

    return F.sort_array(F.transform(F.filter(keys, has_duplicate_hash), to_trigram))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return trigram["phrase"].isin(
            F.get(trigrams, i - 1)["phrase"], F.get(trigrams, i + 1)["phrase"]
        )

    positions = F.filter(trigrams, is_repeated)["place"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(positions, lambda pos: F.sequence(pos, pos + 2)))
        )
    )

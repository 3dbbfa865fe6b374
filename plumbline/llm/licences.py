"""Recognise licences by their sentences (German, Manabe and Inoue, 2010), with built-in functions only.

A text is split into sentences, each is normalised and mapped to the identifiers of known licence
sentences, and the sequence of identifiers is matched against ordered rules. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import constant_array, with_pushdown_barrier
from plumbline.llm.licence_rules import (
    CATEGORIES,
    LICENCE_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    TRIGGER_KEYWORDS,
    LicenceRule,
)

UNKNOWN_SENTENCE = "unknown"
NO_LICENCE = "none"
# A full stop or a blank line. A single line break is not enough, as notices are wrapped; nor is "v. 2.0".
SENTENCE_END_PATTERN = r"(?<!\b[vV])\.\s|\n[ \t\r]*\n"


def scan_licences(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    triggers: Sequence[str] = TRIGGER_KEYWORDS,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``licences``, ``category`` and the ``sentence_ids`` found, in order.

    ``licences`` holds SPDX identifiers in the order of the rules, and ``category`` is the most restrictive
    among them. It is ``unknown`` for legal wording that fits no rule, and ``none`` without any, as for a null
    or empty text. Null and repeated ids pass through, and other columns are ignored.
    """
    found = docs.select(
        "doc_id",
        with_pushdown_barrier(
            _extract_sentence_ids(F.col("text"), sentences, triggers)
        ).alias("ids"),
    )
    matched = found.select(
        "*", with_pushdown_barrier(_match_rules(F.col("ids"), rules)).alias("rules")
    )
    strictest = F.get(F.lit(list(CATEGORIES)), F.array_max("rules.level"))
    category = F.coalesce(
        strictest, F.when(F.size("ids") > 0, "unknown").otherwise(NO_LICENCE)
    )
    licences = F.array_distinct("rules.licence")
    return matched.select(
        "doc_id",
        licences.alias("licences"),
        category.alias("category"),
        F.col("ids").alias("sentence_ids"),
    )


def _contains_any(lowered: Column, words: Iterable[str]) -> Column:
    return reduce(or_, map(lowered.contains, words))


def _normalise_sentence(lowered: Column) -> Column:
    """Words and version numbers parted by single spaces, which also drops comment marks and quotes."""
    words = F.regexp_replace(
        F.regexp_replace(lowered, r"(?<![0-9])\.|\.(?![0-9])", " "), r"[^a-z0-9.]+", " "
    )
    return F.trim(F.replace(words, F.lit("licenc"), F.lit("licens")))


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], triggers: Sequence[str]
) -> Column:
    any_known = r"\b(?:" + "|".join(sentences.values()) + ")"

    def identifier(phrase: Column) -> Column:
        return F.coalesce(
            *(
                F.when(phrase.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in sentences.items()
            )
        )

    def identifiers(sentence: Column) -> Column:
        # Clauses in a list, or lines without a full stop, put several known sentences into one.
        known = F.transform(
            F.regexp_extract_all(sentence, F.lit(any_known), 0), identifier
        )
        unknown = F.array_compact(
            F.array(F.when(sentence.rlike(LICENCE_KEYWORD_PATTERN), UNKNOWN_SENTENCE))
        )
        return F.when(sentence.rlike(any_known), known).otherwise(unknown)

    lowered = F.lower(F.coalesce(text, F.lit("")))
    legal = F.filter(
        F.split(lowered, SENTENCE_END_PATTERN),
        lambda sentence: _contains_any(sentence, triggers),
    )
    return F.flatten(F.transform(F.transform(legal, _normalise_sentence), identifiers))


def _match_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """The rules that match, tried in order; each replaces the sentences it matched by a break."""
    rule_type = "struct<licence: string, level: int, pattern: string>"
    table = constant_array(
        (
            {
                "licence": rule.licence,
                "level": CATEGORIES.index(rule.category),
                "pattern": _build_rule_pattern(rule),
            }
            for rule in rules
        ),
        rule_type,
    )
    no_rules = F.array().cast(f"array<{rule_type}>")

    def try_rule(state: Column, rule: Column) -> Column:
        rest = F.regexp_replace(state["rest"], rule["pattern"], F.lit("|"))
        matched = F.when(rest == state["rest"], state["matched"]).otherwise(
            F.array_append(state["matched"], rule)
        )
        return F.struct(rest.alias("rest"), matched.alias("matched"))

    start = F.struct(
        F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")).alias("rest"),
        no_rules.alias("matched"),
    )
    return F.when(
        F.size(ids) > 0, F.aggregate(table, start, try_rule)["matched"]
    ).otherwise(no_rules)


def _build_rule_pattern(rule: LicenceRule) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences
    )

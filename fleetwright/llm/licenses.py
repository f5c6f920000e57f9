"""Licence detection by matching sequences of known sentences (German et al., 2010).

Each text is split into sentences. Every sentence is normalised and replaced by tags for the
sentence patterns it matches, or by a placeholder if there are none. Rules then consume tag
sequences in order, so each notice is matched by the most specific applicable rule. Processing is
row-level, uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    LEGAL_TERMS_PATTERN,
    LicenseRule,
    LicenseRuleSet,
    SentencePattern,
)
from fleetwright.llm.tables import null_to_empty

# Notices are often hard-wrapped, so a single line break ends a sentence only next to a "Key: value"
# line. The period of an abbreviation, as in "v. 2.0" or "Acme Inc. nor", does not end a sentence.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:v|inc|ltd|corp)\.)\s+"
    r"|\n(?:[ \t\r*#/]*\n|(?=[ \t*#/]*[\w-]+:[ \t]+\S)|(?<=licen[cs]e: \S{1,30}\r?\n))"
)
_UNKNOWN = "unknown"
_UNMATCHED_MARKER = "~"

# A licence header spans this many sentences before the match, and up to two legal sentences after.
_HEADER_SENTENCES = 6


def scan_licenses(
    documents: DataFrame, rule_set: LicenseRuleSet = COMMON_LICENSES
) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses``, ``category`` and legal ``sentences`` in text order.

    ``category`` is the most restrictive category among the detected licences. If none is detected,
    it is ``unknown`` when a licence-related sentence matches no rule, and ``none`` otherwise,
    including for null or empty text. Rows are scanned independently regardless of id, and each text
    is processed in full by a single task, however long. Empty input produces an empty result.
    """
    texts_df = documents.select("doc_id", F.lower(null_to_empty()).alias("text"))
    lower_text = F.col("text")
    # Use explode to stop the optimiser from inlining and re-evaluating the tags at every reference.
    tags = F.when(
        _contains_keyword(lower_text, rule_set), _tag_sentences(lower_text, rule_set)
    ).otherwise("")
    tagged_df = texts_df.select("doc_id", F.explode(F.array(tags)).alias("names"))

    rule_matches = reduce(_apply_rule, rule_set.rules, F.col("names"))
    matched_df = tagged_df.withColumn(
        "claimed", F.when(F.col("names").contains("<"), rule_matches).otherwise("")
    )
    category_ranks = F.regexp_extract_all("claimed", F.lit(r"\[(\d+) ")).cast(
        "array<int>"
    )
    sentences = F.regexp_extract_all("names", F.lit("<([^>]+)>"))
    non_neutral_sentences = F.array_except(
        sentences, F.lit(list(rule_set.neutral)).cast("array<string>")
    )
    return matched_df.select(
        "doc_id",
        F.array_distinct(F.regexp_extract_all("claimed", F.lit(r" ([^\]]+)\]"))).alias(
            "licenses"
        ),
        F.coalesce(
            F.get(F.lit(list(CATEGORIES)), F.array_max(category_ranks)),
            F.when(F.size(non_neutral_sentences) > 0, _UNKNOWN).otherwise("none"),
        ).alias("category"),
        sentences.alias("sentences"),
    )


def _tag_sentences(lower_text: Column, rule_set: LicenseRuleSet) -> Column:
    """Encode a text's sentences as a tag string, e.g. ``<copyright>~<under_GPL=3.0><or_later>``."""

    def match_patterns(sentence: Column) -> Column:
        matches = F.array(
            *[
                _match_sentence(sentence_pattern, sentence)
                for sentence_pattern in rule_set.sentences
            ]
        )
        tags = F.array_join(F.array_sort(F.array_compact(matches))["name"], "")
        fallback_tag = F.when(
            sentence.rlike(LEGAL_TERMS_PATTERN), f"<{_UNKNOWN}>"
        ).otherwise(_UNMATCHED_MARKER)
        return F.coalesce(F.nullif(tags, F.lit("")), fallback_tag)

    def tag_sentence(sentence: Column) -> Column:
        sentence_tags = F.transform(
            F.array(_normalise_sentence(sentence)), match_patterns
        )[0]
        # Skip list item markers (numbers or letters), which are not sentences.
        return F.when(_contains_keyword(sentence, rule_set), sentence_tags).when(
            sentence.rlike(r"\p{L}{4}"), _UNMATCHED_MARKER
        )

    tags = F.array_join(
        F.transform(F.split(lower_text, _SENTENCE_END_PATTERN), tag_sentence), ""
    )
    return F.regexp_replace(
        F.replace(tags, F.lit("=>"), F.lit(">")), r"=(\d+)>", "=$1.0>"
    )


def _contains_keyword(text: Column, rule_set: LicenseRuleSet) -> Column:
    return reduce(or_, map(text.contains, rule_set.cues))


def _normalise_sentence(sentence: Column) -> Column:
    without_periods = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    words = F.trim(F.regexp_replace(without_periods, r"[^\p{L}\d.]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_sentence(sentence_pattern: SentencePattern, sentence: Column) -> Column:
    """Return the match's start position and tag (with any captured value), or null if no match."""
    pattern = rf"\b(?:{sentence_pattern.pattern})\b"
    value = F.regexp_extract(sentence, pattern + "()", 1)
    tag = F.concat(F.lit(f"<{sentence_pattern.name}="), value, F.lit(">"))
    start = F.regexp_instr(sentence, F.lit(pattern))
    return F.when(
        sentence.rlike(pattern), F.struct(start.alias("start"), tag.alias("name"))
    )


def _apply_rule(names: Column, rule: LicenseRule) -> Column:
    """Replace each tag sequence that matches the rule with ``[category_index licence]``."""

    def token_to_regex(token: str) -> str:
        name = token.rstrip("?=")
        value_pattern = "=([^>]+)" if token.endswith("=") else "(?:=[^>]+)?"
        tag_pattern = {"other": _UNMATCHED_MARKER, "end": "$"}.get(
            name, f"<{re.escape(name)}{value_pattern}>"
        )
        return f"(?:{tag_pattern})" + "?" * token.endswith("?")

    pattern = "".join(map(token_to_regex, rule.sequence.split()))
    if rule.yields:
        any_sentence = f"(?:<[^>]{{1,64}}>|{_UNMATCHED_MARKER})"
        before_license = rf"{any_sentence}{{0,{_HEADER_SENTENCES - 1}}}\["
        pattern = rf"(?=<)(?<!\]|\]<[^>]{{1,64}}>){pattern}(?!{before_license})"
    replacement = f"[{CATEGORIES.index(rule.category)} {rule.license.format('$1')}]"
    return F.regexp_replace(names, pattern, replacement)

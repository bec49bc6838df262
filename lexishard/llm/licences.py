"""Rule-based licence detection by sentence matching (German, Manabe and Inoue, 2010).

Uses only row-level built-in column functions, so it needs no Python UDFs and no shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.llm.frames import unique_column_name
from lexishard.llm.licence_rules import (
    CATEGORIES,
    OTHER_TEXT,
    LicenceCatalogue,
    LicenceRule,
    standard_catalogue,
)

_SENTENCE_SEPARATOR = "\n"
_SENTENCE_END = r"[.!?;:](?![\p{L}\p{N}])|[\r|]"


def scan_licences(
    documents: DataFrame,
    catalogue: LicenceCatalogue | None = None,
    output: str = "licensing",
) -> DataFrame:
    """Add ``output``, a struct of ``licences``, ``category``, ``sentences`` and ``n_unexplained``.

    The text is normalised and converted to a sequence of identifiers: one for each known licence
    sentence, and one for each span of other text. Rules then consume runs of identifiers in
    catalogue order, so a three-clause BSD notice does not also match the two-clause rule. A
    sentence may wrap across lines and include comment markers, but a licence that is only
    mentioned inside another sentence is not reported.

    ``licences`` holds the sorted, distinct matches, and ``category`` is the most restrictive of
    their categories, or null. ``sentences`` lists the known sentences in text order.
    ``n_unexplained`` counts those that no rule matched, which suggests a modified notice.

    Null and empty texts have no matches. Rows are scanned independently, so duplicate rows are
    preserved and empty input gives empty output. Other columns pass through unchanged; an existing
    ``output`` column is replaced.
    """
    catalogue = catalogue or standard_catalogue()
    sequence_col = unique_column_name(documents, "sequence")
    matches_col = unique_column_name(documents, "claimed")
    text = F.lower(F.make_valid_utf8("text"))
    has_cue = text.rlike("|".join(map(re.escape, catalogue.cues)))
    sentence_ids = F.when(
        has_cue, _identify_sentences(_normalise(text), catalogue.sentences)
    )
    return (
        documents.withColumn(sequence_col, sentence_ids.otherwise(F.array()))
        .withColumn(matches_col, _apply_rules(F.col(sequence_col), catalogue.rules))
        .withColumn(
            output,
            _build_summary(F.col(sequence_col), F.col(matches_col), catalogue.rules),
        )
        .drop(sequence_col, matches_col)
    )


def _normalise(text: Column) -> Column:
    """Reduce text to space-separated words, with a newline at each possible sentence boundary."""
    delimited = F.regexp_replace(
        F.concat(F.lit(_SENTENCE_SEPARATOR), text, F.lit(_SENTENCE_SEPARATOR)),
        _SENTENCE_END,
        _SENTENCE_SEPARATOR,
    )
    alphanumeric = F.regexp_replace(delimited, r"[^\p{L}\p{N}\n]+", " ")
    collapsed = F.regexp_replace(alphanumeric, r" ?\n[ \n]*", _SENTENCE_SEPARATOR)
    return F.replace(collapsed, F.lit("licence"), F.lit("license"))


def _identify_sentences(normalised: Column, sentences: dict[str, str]) -> Column:
    """Map a text to its sentence identifiers. A known sentence may span possible boundaries."""
    # Let spaces outside character classes also match line breaks.
    multiline_patterns = [
        re.sub(r" (?![^\[]*\])", r"[ \\n]", pattern) for pattern in sentences.values()
    ]
    combined_pattern = "|".join(f"(?:{pattern})" for pattern in multiline_patterns)
    matches = F.regexp_extract_all(
        normalised, F.lit(rf"\n(?:({combined_pattern})(?=\n)|[^\n]+)"), 1
    )

    def classify_sentence(sentence: Column) -> Column:
        case_expr = F.when(sentence == "", OTHER_TEXT)
        for sentence_id, pattern in zip(sentences, multiline_patterns):
            case_expr = case_expr.when(
                sentence.rlike(rf"\A(?:{pattern})\z"), sentence_id
            )
        return case_expr

    return F.transform(matches, classify_sentence)


def _apply_rules(sentence_ids: Column, rules: tuple[LicenceRule, ...]) -> Column:
    """Encode sentences as ``<identifier>`` tags and replace each rule match with ``[licence]``."""

    def build_tag_pattern(sentence_id: str) -> str:
        tag = f"<{re.escape(sentence_id.removesuffix('?'))}>"
        return f"(?:{tag})?" if sentence_id.endswith("?") else tag

    def apply_rule(tags: Column, rule: LicenceRule) -> Column:
        return F.regexp_replace(
            tags, "".join(map(build_tag_pattern, rule.sentences)), f"[{rule.licence}]"
        )

    tags = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    return F.when(F.size(sentence_ids) > 0, reduce(apply_rule, rules, tags)).otherwise(
        ""
    )


def _build_summary(
    sentence_ids: Column, rule_matches: Column, rules: tuple[LicenceRule, ...]
) -> Column:
    category = F.lit(None).cast("string")
    for category_name in reversed(CATEGORIES):
        licence_patterns = sorted(
            {
                re.escape(rule.licence)
                for rule in rules
                if rule.category == category_name
            }
        )
        category = F.when(
            rule_matches.rlike(rf"\[(?:{'|'.join(licence_patterns)})\]"), category_name
        ).otherwise(category)
    licences = F.regexp_extract_all(rule_matches, F.lit(r"\[([^\]]+)\]"), 1)
    return F.struct(
        F.sort_array(F.array_distinct(licences)).alias("licences"),
        category.alias("category"),
        F.array_remove(sentence_ids, OTHER_TEXT).alias("sentences"),
        F.regexp_count(rule_matches, F.lit(f"<(?!{OTHER_TEXT}>)")).alias(
            "n_unexplained"
        ),
    )

"""Detect credentials in text using known regex patterns and the entropy of candidate strings.

Detection runs entirely as row-level SQL expressions, with no Python UDFs, joins or grouping.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.corpus import repartition_if_small


class PatternRule(NamedTuple):
    """Flags matches of ``pattern`` whose secret, captured by ``group``, has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


class EntropyRule(NamedTuple):
    """Flags runs of ``characters`` in which any sliding ``window`` has at least ``bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_RULES = (
    PatternRule("assign", _ASSIGNMENT_PATTERN, 2, 6),
    PatternRule("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    PatternRule("hex", "[0-9a-f]{24,}", 0, 24),
)

# About 95% of random windows reach these thresholds, and a longer secret contains many windows.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", hexdigits, 20, 3.0),
    EntropyRule("entropy_base32", ascii_uppercase + digits, 20, 3.5),
    EntropyRule(
        "entropy_base64", ascii_uppercase + ascii_lowercase + digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: words and multi-word identifiers, paths, UUIDs, sequential characters, placeholders.
ALLOWLIST_PATTERNS = (
    r"^[-_/+]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z]))[0-9]{0,4}+(?:[-_/+]++[0-9]{0,8}+)*+)++$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i)abcdefgh|01234567",
    "(?i)example|placeholder|redacted|changeme|xxxxxx",
)

_SUM_BLOCK_SIZE = 128


def find_secrets(
    docs: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``(kind, start, end)`` with zero-based, end-exclusive code point offsets.

    Pattern rules find leftmost non-overlapping matches and entropy rules check maximal character runs, so spans of
    different kinds may overlap. Spans are sorted by start, then by rule order. ``allowlist`` suppresses entropy
    findings that contain one of its patterns, but never applies to pattern rules. Null text has no secrets, every
    row is scanned regardless of its id, other columns are preserved, and empty input produces an empty result.
    """
    spans_by_rule = [
        *map(_pattern_spans_sql, pattern_rules),
        *(
            _high_entropy_spans_sql(entropy_rule, allowlist)
            for entropy_rule in entropy_rules
        ),
    ]
    kinds = ", ".join(
        _quote_sql_string(rule.kind) for rule in (*pattern_rules, *entropy_rules)
    )
    ranked_spans = (
        f"transform({spans}, s -> struct(s.start, {rank} AS rank, s.end))"
        for rank, spans in enumerate(spans_by_rule)
    )
    sorted_spans = f"sort_array(concat({', '.join(ranked_spans)}))"
    labelled_spans = f"transform({sorted_spans}, s -> struct(array({kinds})[s.rank] AS kind, s.start, s.end))"
    return repartition_if_small(docs).withColumn("secrets", F.expr(labelled_spans))


def max_entropy_sql(candidate: str, rule: EntropyRule) -> str:
    """Build SQL for the maximum Shannon entropy, in bits, over all sliding windows of ``candidate``.

    The candidate must use only the rule's characters and be at least one window long. A window's entropy is
    log2(w) - sum(c * log2(c)) / w over its character counts. Each step changes only two counts, so the sum is
    updated incrementally.
    """
    alphabet_size = len(rule.characters)
    window = rule.window
    entropy_terms = [count * math.log2(count or 1) for count in (0, *range(window + 1))]
    term_deltas = f"array({', '.join(f'{current - previous!r}D' for previous, current in pairwise(entropy_terms))})"
    codes = f"transform(split({candidate}, ''), letter -> instr({_quote_sql_string(rule.characters)}, letter))"
    # Until the window is full, the outgoing code is the sentinel 0, whose count is excluded from the sum.
    window_updates = f"transform(codes, (code, n) -> struct(code AS enters, coalesce(get(codes, n - {window}), 0) AS leaves))"
    delta = f"{term_deltas}[state.counts[move.enters] + 1] - {term_deltas}[greatest(state.counts[move.leaves], 0)]"
    total = f"state.total + IF(move.enters = move.leaves, 0, {delta})"
    counts = _increment_at_sql(
        _increment_at_sql("state.counts", "move.enters", 1), "move.leaves", -1
    )
    min_total = "IF(move.leaves = 0, total, least(state.lowest, total))"
    next_state = _let_sql(
        "total",
        total,
        f"struct({counts} AS counts, total AS total, {min_total} AS lowest)",
    )
    initial_state = f"struct(array_repeat(0, {alphabet_size + 1}) AS counts, 0D AS total, 0D AS lowest)"
    final_state = f"aggregate({_let_sql('codes', codes, window_updates)}, {initial_state}, (state, move) -> {next_state})"
    return f"log2({window}) - {final_state}.lowest / {window}"


def _pattern_spans_sql(shape: PatternRule) -> str:
    secret = f"regexp_extract(found.value, {_quote_sql_string(shape.pattern)}, {shape.group})"
    return _spans_sql(shape.pattern, f"length({secret}) >= {shape.shortest}")


def _high_entropy_spans_sql(rule: EntropyRule, allowlist: Sequence[str]) -> str:
    char_class = _character_class(rule.characters)
    predicates = [
        f"found.value NOT RLIKE {_quote_sql_string(pattern)}" for pattern in allowlist
    ]
    predicates.append(
        f"{max_entropy_sql('found.value', rule)} >= {rule.bits - 1e-9!r}D"
    )
    return _spans_sql(
        f"(?<!{char_class}){char_class}{{{rule.window},}}", " AND ".join(predicates)
    )


def _spans_sql(pattern: str, condition: str) -> str:
    """Build SQL for the ``(start, end)`` of every match that satisfies ``condition`` on ``found.value``."""
    filtered_matches = f"filter({_matches_sql(pattern)}, found -> {condition})"
    return f"transform({filtered_matches}, found -> struct(found.end - length(found.value) AS start, found.end))"


def _matches_sql(pattern: str) -> str:
    """Build SQL for the ``(value, end)`` of every match. End offsets are cumulative sums of match and gap lengths."""
    gaps = f"slice(split(text, {_quote_sql_string(pattern)}), 1, size(matched))"
    ends = _running_totals_sql(
        f"zip_with({gaps}, matched, (gap, value) -> length(gap) + length(value))"
    )
    matches_with_ends = f"zip_with(matched, {ends}, (value, total) -> named_struct('value', value, 'end', total))"
    matches = f"regexp_extract_all(text, {_quote_sql_string(pattern)}, 0)"
    return _let_sql(
        "matched", matches, f"IF(size(matched) > 0, {matches_with_ends}, array())"
    )


def _running_totals_sql(numbers: str) -> str:
    """Build SQL for running totals. Each append copies the array, so sum in blocks to stay fast with many matches."""

    def prefix_sums_sql(values: str) -> str:
        return f"aggregate({values}, array(0), (sums, number) -> array_append(sums, element_at(sums, -1) + number))"

    starts = f"sequence(1, size(numbers), {_SUM_BLOCK_SIZE})"
    blocks = _let_sql(
        "numbers",
        numbers,
        f"transform({starts}, n -> {prefix_sums_sql(f'slice(numbers, n, {_SUM_BLOCK_SIZE})')})",
    )
    block_offsets = f"slice({prefix_sums_sql('transform(blocks, block -> element_at(block, -1))')}, 1, size(blocks))"
    add_offset = f"(block, base) -> transform(slice(block, 2, {_SUM_BLOCK_SIZE}), total -> base + total)"
    return _let_sql(
        "blocks", blocks, f"flatten(zip_with(blocks, {block_offsets}, {add_offset}))"
    )


def _increment_at_sql(counts: str, index: str, amount: int) -> str:
    """Build SQL for a copy of ``counts`` with ``amount`` added to the element at ``index``."""
    parts = f"slice(old, 1, {index}), array(old[{index}] + {amount}), slice(old, {index} + 2, size(old))"
    return _let_sql("old", counts, f"concat({parts})")


def _let_sql(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark skips subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _character_class(characters: str) -> str:
    return (
        "["
        + "".join(char if char.isalnum() else f"\\{char}" for char in characters)
        + "]"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Rule-based quality filtering: compute metrics once, then apply any number of policies.

The metrics table holds every measurement and a bitmask of failed rules. Policies and ablations
evaluate only the bitmask, so trying another policy never rescans the text.
"""

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import code_points, per_text, with_fields

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words inside a window of WINDOW_WORDS words that occurs more than once",
    "n_echo_words": "words that equal the word before",
    "n_top_word": "occurrences of the commonest word",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
}

# Failure condition for each rule. Bits are assigned by position, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "echoes": "100 * n_echo_words > 20 * n_words",
    "one_word_dominates": "100 * n_top_word > 25 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerance`` ``warning`` rules."""

    version: str
    fatal: int
    warning: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        warning_count = F.bit_count(failure_bits.bitwiseAND(self.warning))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            warning_count <= self.tolerance
        )


BASE_POLICY = QualityPolicy("base-1", rule_mask("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=BASE_POLICY.fatal | rule_mask("symbols", "echoes", "shouting"),
    warning=rule_mask(
        "repeated_lines", "word_length", "one_word_dominates", "few_letters"
    ),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy("strict-1", rule_mask(*RULES))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` and ``failure_bits`` for each row of ``docs``.

    Text is never truncated. Null text is treated as empty: all metrics are zero and it fails
    ``too_short``. A value exactly at a threshold passes. Duplicate rows are preserved, and other
    columns are ignored.
    """
    metrics_udf = per_text(
        _measure_text, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    metrics = docs.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    bitmask_expr = " | ".join(
        f"if({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    return metrics.withColumn("failure_bits", F.expr(bitmask_expr))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version to the metrics, replacing existing values."""
    passes = policy.keeps(F.col("failure_bits"))
    return with_fields(
        metrics, F.struct(passes.alias("kept"), F.lit(policy.version).alias("policy"))
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of each ``rule`` under each ``policy``. Empty input yields no rows.

    ``failing_docs`` fail the rule, and ``kept_docs`` pass the policy. ``regained_docs`` and
    ``regained_words`` count what would also pass with the rule disabled. ``implied_bits`` is the
    bitmask of rules failed by every failing document, which reveals redundant rules.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failure_bits = F.col("failure_bits")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            (failure_bits.bitwiseAND(bit) != 0).alias("fails"),
            policy.keeps(failure_bits).alias("kept"),
            policy.keeps(failure_bits.bitwiseAND(~bit)).alias("kept_without"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    exploded = bitmask_counts.select("*", F.inline(F.array(*ablations)))
    return exploded.groupBy("policy", "rule").agg(
        F.expr("sum(if(fails, docs, 0)) AS failing_docs"),
        F.expr("sum(if(kept, docs, 0)) AS kept_docs"),
        F.expr("sum(if(kept_without AND NOT kept, docs, 0)) AS regained_docs"),
        F.expr("sum(if(kept_without AND NOT kept, words, 0)) AS regained_words"),
        F.expr("bit_and(if(fails, failure_bits, NULL)) AS implied_bits"),
    )


def _measure_text(text: str) -> dict[str, int]:
    encoded = text.encode()
    words = encoded.split()
    lines = list(filter(bytes.strip, encoded.split(b"\n")))
    characters = code_points(text).view("U1")
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(encoded) + sum(map(len, words)),
        "n_symbols": len(encoded) - len(encoded.translate(None, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": sum(map(operator.eq, words, islice(words, 1, None))),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_letters": np.count_nonzero(np.strings.isalpha(characters)),
        "n_capitals": np.count_nonzero(np.strings.isupper(characters)),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in duplicate n-grams. Candidates are found by hash, then compared exactly."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_seen, covered = {}, bytearray(len(words))
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_seen.setdefault(
            b" ".join(words[start : start + WINDOW_WORDS]), start
        )
        if first_start != start:
            for index in (first_start, start):
                covered[index : index + WINDOW_WORDS] = b"\1" * WINDOW_WORDS
    return covered.count(1)

"""Quality filtering with weak supervision, using only built-in Spark SQL functions.

Each rule is a labelling function that votes good, votes junk or abstains. No ground-truth labels
are needed: expectation-maximisation estimates each rule's per-class accuracy from the agreement
between rules across the corpus (Dawid and Skene, 1979). Documents are then classified by their
posterior probability of being good, so a single unreliable rule cannot reject one.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    split,
    when,
)

from plaintscope.llm.corpus import select_keyed_texts, saved, filter_by_key

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Label model priors and their weight as a pseudocount of documents. The accuracies are asymmetric
# because a rule rarely rejects good text, but detects only some kinds of junk.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_GOOD = 0.97
_PRIOR_ACCURACY_BAD = 0.4
_PRIOR_PSEUDOCOUNT = 20
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


class Rule(NamedTuple):
    """A labelling function defined by two SQL predicates on :func:`compute_text_signals` columns.

    The rule abstains when neither predicate is true.
    """

    name: str
    good: str
    junk: str

    def vote(self) -> Column:
        return (
            when(F.expr(self.junk), JUNK)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule("lone_marks", "n_lone_marks < 0.1 * n_words", "n_lone_marks > 0.25 * n_words"),
    Rule("marks", "n_marks < 0.1 * word_chars", "n_marks > 0.25 * word_chars"),
    Rule("digits", "n_digits < 0.1 * word_chars", "n_digits > 0.5 * word_chars"),
    Rule("capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.5 * word_chars"),
    Rule(
        "function_words",
        "n_function_words > 0.1 * n_words",
        "n_words >= 20 AND n_function_words < 0.04 * n_words",
    ),
    Rule(
        "line_endings", "n_open_lines < 0.05 * n_lines", "n_open_lines > 0.3 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    on_good: tuple[float, ...]
    on_junk: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratios (good versus junk), keyed by vote."""
        return [
            {
                GOOD: math.log(good_acc / (1 - junk_acc)),
                ABSTAIN: 0.0,
                JUNK: math.log((1 - good_acc) / junk_acc),
            }
            for good_acc, junk_acc in zip(self.on_good, self.on_junk)
        ]

    def prior_odds(self) -> float:
        """Return the prior log-odds of being good, which apply when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_odds())
        for i, weights in enumerate(self.evidence()):
            for vote in (GOOD, JUNK):
                log_odds += when(votes[i] == vote, weights[vote]).otherwise(0)
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the text signals, ``votes``, ``quality`` and filter flags for each input row.

    See :func:`compute_text_signals` for the signals. ``base_failed`` flags texts with fewer than
    10 words, or with over 20% of their words in repeated five-word windows. For the remaining rows,
    ``kept`` is true if ``quality``, the posterior probability, is at least ``min_probability``. The
    label model is fitted on all rows.

    Null or empty texts have no words and fail. Duplicate rows each count towards the fit and get
    the same result; null or duplicate ``doc_id`` values pass through unchanged. Long texts are not
    truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    votes = array(*(rule.vote() for rule in rules))
    votes_df = saved(compute_text_signals(docs), "signals").withColumn("votes", votes)
    # Safe to collect: there are at most 3 ** len(rules) vote patterns, regardless of corpus size.
    pattern_counts = {
        tuple(pattern): n for pattern, n in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (
        votes_df.withColumn("quality", model.posterior(col("votes")))
        .withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all input columns."""
    passed_df = assess_quality(docs, rules, min_probability).filter("kept")
    return filter_by_key(docs, passed_df.select("key"))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model to vote pattern counts using expectation-maximisation.

    Each rule is constrained to be no worse than chance, which also prevents label switching.
    """
    model = LabelModel(
        _PRIOR_GOOD_FRACTION,
        (_PRIOR_ACCURACY_GOOD,) * n_rules,
        (_PRIOR_ACCURACY_BAD,) * n_rules,
    )
    for _ in range(_MAX_ITERATIONS):
        rule_weights, good_counts, junk_counts = model.evidence(), {}, {}
        for votes, count in pattern_counts.items():
            log_odds = model.prior_odds() + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes)
            )
            good_counts[votes] = count * (1 + math.tanh(log_odds / 2)) / 2
            junk_counts[votes] = count - good_counts[votes]
        good_accuracies = tuple(
            _estimate_rule_accuracy(good_counts, i, GOOD, _PRIOR_ACCURACY_GOOD)
            for i in range(n_rules)
        )
        junk_accuracies = tuple(
            max(
                _estimate_rule_accuracy(junk_counts, i, JUNK, _PRIOR_ACCURACY_BAD),
                1 - good_accuracies[i],
            )
            for i in range(n_rules)
        )
        good_fraction = _smoothed_ratio(
            sum(good_counts.values()),
            sum(pattern_counts.values()),
            _PRIOR_GOOD_FRACTION,
        )
        delta = math.dist(
            (good_fraction, *good_accuracies, *junk_accuracies),
            (model.good_share, *model.on_good, *model.on_junk),
        )
        model = LabelModel(good_fraction, good_accuracies, junk_accuracies)
        if delta < _TOLERANCE:
            break
    return model


def _estimate_rule_accuracy(
    class_counts: Mapping[tuple[int, ...], float],
    rule_index: int,
    label: int,
    prior: float,
) -> float:
    n_votes = sum(
        weight for votes, weight in class_counts.items() if votes[rule_index] != ABSTAIN
    )
    n_correct = sum(
        weight for votes, weight in class_counts.items() if votes[rule_index] == label
    )
    return _smoothed_ratio(n_correct, n_votes, prior)


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + _PRIOR_PSEUDOCOUNT * prior) / (total + _PRIOR_PSEUDOCOUNT)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id`` and the counts used by the rules, computed independently per row.

    Words are split on ASCII whitespace and lines on ``\\n``; blank lines are ignored. A mark is a
    character that is neither a letter nor a digit. Function words are approximated as words of up
    to three lowercase letters, a heuristic that works for most alphabetic languages.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    tokenized_df = select_keyed_texts(docs).withColumns(
        {"words": regexp_extract_all("text", lit(r"\S+"), 0), "lines": lines}
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def lacks_terminal_punctuation(line: Column) -> Column:
        return ~right(line, lit(8)).rlike(r"[.!?:…。][\"'”’»)]*\s*$")

    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_open_lines": size(F.filter("lines", lacks_terminal_punctuation)),
        "n_repeat_words": col("n_repeat_words"),
        "n_lone_marks": count_matches(r"\s[^\s\p{L}\d]++(?!\S)"),
        "n_marks": count_matches(r"[^a-z\s\d\p{L}\p{M}]"),
        "n_digits": count_matches(r"\d"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_function_words": count_matches(r" \p{Ll}{1,3}+(?![^\s,.])"),
    }
    signal_cols = (count.cast("long").alias(name) for name, count in signals.items())
    return _with_repeat_words(tokenized_df).select("key", "doc_id", *signal_cols)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by windows repeated within the text.

    A text's windows are only sorted if they contain a duplicate.
    """
    window_regex = " ".join(["[^ ]++"] * REPEAT_WINDOW)
    column_exprs = {
        "windows": f"regexp_extract_all(concat_ws(' ', '', words), ' (?=({window_regex}))')",
        "ranked": """IF(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (w, i) -> named_struct('phrase', w, 'start', i))))""",
        "starts": """sort_array(filter(ranked, (w, i) ->
            w.phrase = get(ranked, i - 1).phrase OR w.phrase = get(ranked, i + 1).phrase).start)""",
        "n_repeat_words": f"""aggregate(
            transform(starts, (s, i) -> least({REPEAT_WINDOW}, s - get(starts, i - 1))),
            0, (total, reach) -> total + reach)""",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df

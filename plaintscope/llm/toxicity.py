"""Toxicity scoring with a factorization machine over hashed terms.

The model learns a weight for each term plus pairwise interactions, such as an insult co-occurring
with the name of a group. The features of a text are its distinct lowercase terms and their five-
and seven-character prefixes, which act as stems shared by inflected forms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from plaintscope.llm import arrays
from plaintscope.llm.corpus import Batches, map_batches, saved
from plaintscope.llm.factorization import (
    FactorizationMachine,
    SparseFeatures,
    fit_factorization_machine,
)
from plaintscope.llm.terms import TermBatch, split_terms
from plaintscope.runtime.session import register_pickle_by_value, repartition_if_small

_HASH_BITS = 32
_STEM_LENGTHS = (5, 7)
_UNCERTAIN_SCORE_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most ``max_rows`` labelled documents are sampled by a hash of their ids. Each of the two
    feature selection passes keeps at most ``max_terms`` hashed terms: those most associated with
    the label, with a likelihood-ratio statistic of at least ``min_evidence``. A ``rank`` of 0 gives
    a linear model.
    """

    max_rows: int = 50_000
    max_terms: int = 4096
    min_evidence: float = 15.0
    rank: int = 8
    steps: int = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected terms and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    The name of a group may be equally common in clean and toxic texts, and only be predictive in
    combination with an insult. Feature selection therefore runs twice: on all rows, then on the
    rows where an initial model is uncertain.

    Null labels and labels without an id are ignored. Conflicting labels resolve to toxic, and rows
    are deduplicated. Without usable labels, every text gets the same score, below 0.5.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(*sample_order)
        .limit(config.max_rows)
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    sample = saved(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text")),
        "labelled",
    )
    model = _fit(sample, _select_informative_terms(sample, config), config)
    uncertain_df = score_toxicity(sample, model).filter(
        col("score").between(*_UNCERTAIN_SCORE_RANGE)
    )
    terms = np.union1d(
        model.terms, _select_informative_terms(saved(uncertain_df, "undecided"), config)
    )
    return model if len(terms) == len(model.terms) else _fit(sample, terms, config)


def _fit(sample: DataFrame, terms: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    def encode(batches: Batches) -> Iterator:
        for batch in arrays.split_batches(batches):
            features = _extract_features(batch["text"], terms)
            feature_lists = pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(features.sizes), features.indices
            )
            yield batch["doc_id"], batch["toxic"], feature_lists

    encoded_df = map_batches(
        sample, encode, "doc_id long, toxic long, features array<int>"
    )
    table = encoded_df.toArrow().sort_by("doc_id")
    feature_lists = table["features"].combine_chunks()
    features = SparseFeatures(
        feature_lists.flatten().to_numpy(), feature_lists.value_lengths().to_numpy()
    )
    labels = table["toxic"].to_numpy()
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            features, labels, len(terms), config.rank, config.steps
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic. Only ``text`` is used.

    A null or empty text is scored like a text with no selected terms. Identical texts get the same
    score, an existing ``score`` column is replaced, and empty input returns an empty DataFrame.
    """
    register_pickle_by_value()

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in arrays.balanced_slices(
                arrays.byte_sizes(texts), arrays.BATCH_BYTES
            ):
                yield pa.array(
                    model.machine.probabilities(
                        _extract_features(texts[batch_slice], model.terms)
                    )
                )

    return repartition_if_small(docs).withColumn(
        "score", score(make_valid_utf8("text"))
    )


def _hash_term_forms(terms: TermBatch) -> Iterator[np.ndarray]:
    lowercase = pc.utf8_lower(terms.distinct)
    for form in (
        lowercase,
        *(pc.utf8_slice_codeunits(lowercase, 0, length) for length in _STEM_LENGTHS),
    ):
        yield arrays.hash_strings(form) >> (64 - _HASH_BITS)


def _distinct_pairs(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and unpack pairs encoded as ``doc_index << _HASH_BITS | feature``."""
    packed = np.sort(np.concatenate(pairs))
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> _HASH_BITS, packed & (2**_HASH_BITS - 1)


def _extract_features(texts: pa.Array, vocab: np.ndarray) -> SparseFeatures:
    terms = split_terms(texts)
    vocab_set = arrays.HashSet(vocab)
    pairs = []
    for hashes in _hash_term_forms(terms):
        in_vocab = np.zeros(len(hashes), bool)
        in_vocab[vocab_set.find(hashes)] = True
        positions = np.flatnonzero(in_vocab.take(terms.numbers))
        doc_indices = terms.bounds.searchsorted(positions, "right") - 1
        pairs.append(
            doc_indices << _HASH_BITS
            | vocab.searchsorted(hashes[terms.numbers[positions]])
        )
    doc_indices, feature_indices = _distinct_pairs(pairs)
    return SparseFeatures(
        feature_indices, np.bincount(doc_indices, minlength=len(texts))
    )


def _count_terms(batches: Batches) -> Iterator:
    for batch in arrays.split_batches(batches):
        terms = split_terms(batch["text"])
        doc_indices = arrays.parent_indices(np.diff(terms.bounds)) << _HASH_BITS
        forms = (
            hashes.view(np.int64).take(terms.numbers)
            for hashes in _hash_term_forms(terms)
        )
        doc_indices, hashes = _distinct_pairs([doc_indices | form for form in forms])
        labels = batch["toxic"].to_numpy()[doc_indices]
        term_label_keys, counts = np.unique(2 * hashes + labels, return_counts=True)
        yield term_label_keys // 2, counts, counts * (term_label_keys % 2)


def _select_informative_terms(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the top terms by a G-test of term presence against the document label."""
    total_docs, total_toxic = map(
        lit, sample.agg(count("*"), count_if(col("toxic") == 1)).first()
    )

    def log_likelihood(successes, trials):
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    term_docs = F.sum("docs")
    term_toxic = F.sum("toxic_docs")
    alt_loglik = log_likelihood(term_toxic, term_docs) + log_likelihood(
        total_toxic - term_toxic, total_docs - term_docs
    )
    top_terms = (
        map_batches(sample, _count_terms, "term long, docs long, toxic_docs long")
        .groupBy("term")
        .agg(
            (2 * (alt_loglik - log_likelihood(total_toxic, total_docs))).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(config.max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy()).astype(np.uint64)

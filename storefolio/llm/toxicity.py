"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, so similarity over the full vocabulary mostly reflects topic. Vectors therefore
hold only the terms associated with the toxic label, the usual feature selection for k-NN text classifiers (Yang
and Pedersen, 1997). The neighbours cast a distance-weighted vote, which is calibrated to a probability by Platt
scaling fitted on leave-one-out votes (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from storefolio.llm.block_max import BlockMaxIndex, SparseRows
from storefolio.llm.corpus import select_ids_and_texts
from storefolio.session import checkpoint

MAX_EXAMPLES = 30_000
MAX_TERMS = 5000
NEIGHBOURS = 15

# A word's proper prefixes of these lengths also count as terms. These stems generalize a label to other forms of the
# word, and feature selection decides which of them to keep.
STEM_LENGTHS = range(3, 10)
STEM_MARKER = "-"
# The critical value for p = 1 / 100,000, as about 100,000 candidate terms are tested.
MIN_LOG_LIKELIHOOD_RATIO = 19.5
# With many examples, even a tiny effect is significant for a common word. A term must also be this many times as
# frequent in toxic examples as in the others.
MIN_LIFT = 5
# The weight of the class prior in the vote. The prior dominates for a text without close neighbours.
PRIOR_WEIGHT = 0.5
BATCH_BYTES = 4 << 20

SCORES_SCHEMA = "doc_id bigint, score double, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class Vocabulary:
    """The selected ``terms`` and their inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors, weighting each term by ``(1 + log(count)) * idf``."""
        _, row_ids, term_ids, counts = count_terms(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        norms = np.sqrt(np.bincount(row_ids, weights**2, len(texts)))
        return SparseRows(
            Ragged(term_ids, np.searchsorted(row_ids, np.arange(len(texts) + 1))),
            weights / norms[row_ids],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: the indexed examples with their ids and labels, and the calibration parameters."""

    space: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    prior: float
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, neighbour_rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds for each list of neighbours, weighted by squared cosine similarity."""
        weights = cosines**2
        toxic = np.append(self.toxic, 0)[neighbour_rows]
        toxic_weight = (weights * toxic).sum(1) + PRIOR_WEIGHT * self.prior
        non_toxic_weight = (weights * (1 - toxic)).sum(1) + PRIOR_WEIGHT * (
            1 - self.prior
        )
        return self.slope * np.log(toxic_weight / non_toxic_weight) + self.intercept


def count_terms(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms (``vocab``, if given) and arrays of text index, term index and count, sorted by text and term.

    Terms are the lower-cased alphanumeric tokens and their stems, which end in ``STEM_MARKER``.
    """
    words, word_ids = split_words(texts)
    tokens, token_ids = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN\pM]+", " ")
    )
    terms, source_ids = _with_stems(tokens)
    vocab = terms.unique() if vocab is None else vocab
    term_ids = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    matched = matched[np.argsort(source_ids[matched], kind="stable")]
    terms_by_token = Ragged(
        term_ids[matched],
        lengths_to_offsets(np.bincount(source_ids[matched], minlength=len(tokens))),
    ).take(token_ids.values)
    term_ids = terms_by_token.values
    word_offsets = terms_by_token.offsets[token_ids.offsets]
    lengths = np.diff(word_offsets)[word_ids.values]
    term_ids = term_ids[concat_ranges(word_offsets[word_ids.values], lengths)]
    keys, counts = np.unique(
        np.repeat(word_ids.owners(), lengths) << 32 | term_ids, return_counts=True
    )
    return vocab, *np.divmod(keys, 1 << 32), counts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (doc_id, toxic) marks 0 or 1. IDF is computed over all ``docs``.

    The model is limited to ``max_examples`` labelled documents, sampled by hash, and their ``max_terms`` most
    discriminative terms. Other label values are ignored. Examples are deduplicated by text, and an id or text with
    conflicting labels counts as toxic.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = select_ids_and_texts(docs).join(F.broadcast(sampled), "doc_id")
    examples = checkpoint(
        labelled.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    n_examples, n_toxic = examples.select(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    terms = _select_discriminative_terms(examples, n_examples, n_toxic, max_terms)
    vocab = Vocabulary(terms, _compute_idf(docs, terms))

    vectorized = _vectorize_examples(examples, vocab)
    vectors = SparseRows(
        Ragged.from_arrow(vectorized["terms"]),
        Ragged.from_arrow(vectorized["weights"]).values,
    )
    toxic = vectorized["toxic"].to_numpy()
    prior = (n_toxic + 0.5) / (n_examples + 2)
    index = BlockMaxIndex(vectors, len(terms))
    model = ToxicityModel(
        vocab, index, vectorized["doc_id"].to_numpy(), toxic, prior, neighbours
    )
    return _calibrate(model, examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``evidence`` (the neighbours, nearest first).

    The score depends only on the text. A text that is null, empty or entirely out of vocabulary gets no evidence and
    the calibrated prior as its score; a model without examples returns 0.25. Every row is scored independently,
    including duplicates and rows with null ids. Other columns are not read.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            neighbour_rows, cosines = model.index.nearest(
                model.space.vectors(batch["text"]), model.neighbours
            )
            found = neighbour_rows >= 0
            columns = [
                model.doc_ids[neighbour_rows[found]],
                model.toxic[neighbour_rows[found]],
                cosines[found],
            ]
            examples = pa.StructArray.from_arrays(
                columns, ["doc_id", "toxic", "cosine"]
            )
            evidence = pa.ListArray.from_arrays(
                lengths_to_offsets(found.sum(1)), examples
            )
            scores = _logistic(model.log_odds(neighbour_rows, cosines))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "evidence": evidence}
            )

    return select_ids_and_texts(docs).mapInArrow(score_partition, SCORES_SCHEMA)


def _with_stems(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens followed by all their stems, and the index of each term's source token."""
    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens]
    source_ids = [np.arange(len(tokens))]
    for length in STEM_LENGTHS:
        source_ids.append(np.flatnonzero(lengths > length))
        prefixes = pc.utf8_slice_codeunits(tokens.take(source_ids[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(prefixes, "", STEM_MARKER))
    return pa.concat_arrays(terms), np.concatenate(source_ids)


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, max_terms: int
) -> pa.Array:
    """Select the terms most overrepresented in toxic examples, using Dunning's log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            terms, row_ids, term_ids, _ = count_terms(batch["text"])
            toxic_counts = np.bincount(
                term_ids[batch["toxic"].to_numpy()[row_ids] == 1], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "n_all": np.bincount(term_ids), "n_toxic": toxic_counts}
            )

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term string, n_all bigint, n_toxic bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic")
    )
    hits, trials = F.col("n_toxic"), F.col("n_all")
    alt_log_likelihood = log_likelihood(hits, trials) + log_likelihood(
        n_toxic - hits, n_examples - trials
    )
    llr = 2 * (alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_examples)))
    exceeds_min_lift = (
        hits * (n_examples - n_toxic) > MIN_LIFT * (trials - hits) * n_toxic
    )
    significant_terms = totals.where(
        exceeds_min_lift & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    top_terms = significant_terms.orderBy(llr.desc(), "term").limit(max_terms).collect()
    return pa.array(sorted(row.term for row in top_terms), pa.string())


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in slice_text_batches(batches, BATCH_BYTES):
            counts += np.bincount(
                count_terms(batch["text"], terms)[2], minlength=len(terms)
            )
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "n_docs": counts[counts > 0]}
        )

    partial_counts = select_ids_and_texts(docs).mapInArrow(
        count_doc_frequencies, "number bigint, n_docs bigint"
    )
    counts = dict(partial_counts.groupBy("number").agg(F.sum("n_docs")).collect())
    return 1 + np.log(
        (1 + docs.count())
        / (1 + np.array([counts.get(term_id, 0) for term_id in range(len(terms))]))
    )


def _vectorize_examples(examples: DataFrame, vocab: Vocabulary) -> dict[str, pa.Array]:
    """Collect the non-empty example vectors, sorted by highest-weighted term so similar rows share an index block."""

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            vectors = vocab.vectors(batch["text"])
            weights = Ragged(vectors.weights, vectors.terms.offsets).to_arrow(
                pa.float64()
            )
            with_terms = batch.select(["doc_id", "toxic"]).append_column(
                "terms", vectors.terms.to_arrow(pa.int32())
            )
            yield with_terms.append_column("weights", weights)

    vectors = examples.mapInArrow(
        vectorize_partition,
        "doc_id bigint, toxic int, terms array<int>, weights array<double>",
    )
    top_term = F.array_max(F.arrays_zip("weights", "terms"))["terms"]
    keyed = vectors.where(F.size("terms") > 0).withColumns(
        {"heaviest": top_term, "shuffled": F.hash("doc_id")}
    )
    table = keyed.toArrow().sort_by(
        [(name, "ascending") for name in ("heaviest", "shuffled", "doc_id")]
    )
    return {name: table[name].combine_chunks() for name in vectors.columns}


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling by Newton's method. An L2 penalty keeps it near the uncalibrated vote on small samples."""

    def predict_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            neighbour_rows, cosines = model.index.nearest(
                model.space.vectors(batch["text"]), model.neighbours + 1
            )
            is_self = (
                np.append(model.doc_ids, 0)[neighbour_rows]
                == batch["doc_id"].to_numpy()[:, None]
            )
            is_self[:, -1] |= ~is_self.any(1)
            yield pa.record_batch(
                {
                    "vote": model.log_odds(neighbour_rows, cosines * ~is_self),
                    "toxic": batch["toxic"],
                }
            )

    predictions = examples.mapInArrow(
        predict_leave_one_out, "vote double, toxic int"
    ).toArrow()
    votes, toxic = (
        column.to_numpy()
        for column in predictions.sort_by(
            [(name, "ascending") for name in predictions.column_names]
        )
    )
    features = np.column_stack((votes, np.ones(len(votes))))
    identity_coefs = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(25):
        scores = _logistic(features @ coefs)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(2)
        coefs += np.linalg.solve(
            hessian, features.T @ (toxic - scores) - (coefs - identity_coefs)
        )
    return replace(model, slope=max(coefs[0], 0.0), intercept=coefs[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

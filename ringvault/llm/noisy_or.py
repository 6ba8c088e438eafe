"""Noisy-OR training and inference over logistic sentence scores, for one batch of documents."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringvault.llm.hashed_text import distinct, mix64, split_words, string_hashes

NUM_FEATURES = 1 << 22
GRAM_BYTES = (4, 5, 6)


@dataclass(frozen=True)
class DocumentBags:
    """Sparse encoding of documents as bags of sentences, sentences as words, and terms as features.

    Terms are distinct words. An index array named ``a_b`` maps each ``a`` index to a ``b`` index.
    """

    documents: int
    terms: int
    sentence_document: np.ndarray
    sentence_has_words: np.ndarray
    word_sentence: np.ndarray
    word_term: np.ndarray
    gram_term: np.ndarray
    gram_feature: np.ndarray

    @classmethod
    def of(cls, documents: pa.LargeListArray) -> Self:
        sentence_counts = pc.list_value_length(documents).to_numpy()
        words, word_sentence = split_words(documents.flatten())
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), r"[^\pL\pM\pN]+", " "
        )
        terms = pc.ascii_trim_whitespace(normalized).dictionary_encode()
        return cls(
            len(documents),
            len(terms.dictionary),
            np.repeat(np.arange(len(documents)), sentence_counts),
            np.bincount(word_sentence, minlength=sentence_counts.sum()) > 0,
            word_sentence,
            terms.indices.to_numpy()[words.indices.to_numpy()],
            *_extract_ngram_features(terms.dictionary),
        )

    def only(self, features: np.ndarray) -> Self:
        """Keep only ``features``, reindexed by position, and the words that have any of them.

        Words are deduplicated per sentence so that repeating a weak signal cannot inflate a score.
        """
        feature_index = np.full(NUM_FEATURES, -1, np.int32)
        feature_index[features] = np.arange(len(features))
        reindexed = feature_index[self.gram_feature]
        gram_term = self.gram_term[reindexed >= 0]
        word_mask = (np.bincount(gram_term, minlength=self.terms) > 0)[self.word_term]
        word_sentence, word_term = _distinct_pairs(
            self.word_sentence[word_mask], self.word_term[word_mask]
        )
        return replace(
            self,
            word_sentence=word_sentence,
            word_term=word_term,
            gram_term=gram_term,
            gram_feature=reindexed[reindexed >= 0],
        )

    def to_sentences(self, feature_values: np.ndarray) -> np.ndarray:
        term_values = _sum_by_group(
            self.gram_term, feature_values[self.gram_feature], self.terms
        )
        return _sum_by_group(
            self.word_sentence, term_values[self.word_term], len(self.sentence_document)
        )

    def to_features(self, sentence_values: np.ndarray, n_features: int) -> np.ndarray:
        term_values = _sum_by_group(
            self.word_term, sentence_values[self.word_sentence], self.terms
        )
        return _sum_by_group(self.gram_feature, term_values[self.gram_term], n_features)


@dataclass(frozen=True)
class NoisyOr:
    """Noisy-OR classifier. A sentence's log odds are the bias plus its words' feature weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        bags: DocumentBags,
        is_positive: np.ndarray,
        sample_weight: np.ndarray,
        max_features: int = 2000,
        penalty_scale: float = 10.0,
        steps: int = 300,
    ) -> Self:
        """Minimize the weighted document log loss plus an L1 penalty using projected Adam.

        A feature's penalty grows as its document-level log-likelihood ratio falls below
        ``penalty_scale``. The penalty is warmed up because each label's gradient is initially
        spread over all sentences. A small label noise term keeps single documents from dominating.
        """
        features, llr = _select_discriminative_features(bags, is_positive, max_features)
        if not is_positive.any():
            return cls(features, llr, -np.inf)
        bags, label_noise = bags.only(features), 1e-3
        theta = np.r_[np.full(len(features), 0.1), -7.0]
        first_moment = np.zeros_like(theta)
        second_moment = np.zeros_like(theta)
        for step in range(1, steps + 1):
            sentence_probs, doc_probs = cls(features, theta[:-1], theta[-1])._scores(
                bags
            )
            negative_probs = 1 - doc_probs
            doc_grad = negative_probs / np.where(
                is_positive, -doc_probs - label_noise, negative_probs + label_noise
            )
            sentence_grad = (sample_weight * doc_grad)[
                bags.sentence_document
            ] * sentence_probs
            grad = np.r_[
                bags.to_features(sentence_grad, len(features)), sentence_grad.sum()
            ]
            grad[:-1] += (penalty_scale / llr) ** 2 * min(2 * step / steps, 1)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.02 * (grad**2 - second_moment)
            learning_rate = 0.2 * min(3 * (1 - step / steps), 1)
            theta -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-2)
            )
            theta[:-1] = theta[:-1].clip(min=0)
        is_active = theta[:-1] > 0
        return cls(features[is_active], theta[:-1][is_active], float(theta[-1]))

    def scores(self, bags: DocumentBags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probabilities per sentence and per document."""
        return self._scores(bags.only(self.features))

    def _scores(self, bags: DocumentBags) -> tuple[np.ndarray, np.ndarray]:
        log_odds = self.bias + bags.to_sentences(self.weights)
        hazards = np.logaddexp(0, log_odds) * bags.sentence_has_words
        doc_hazards = _sum_by_group(bags.sentence_document, hazards, bags.documents)
        return -np.expm1(-hazards), -np.expm1(-doc_hazards)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(float, copy=False)


def _distinct_pairs(
    groups: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(groups.astype(np.int64) << 32 | terms), 1 << 32)


def _extract_ngram_features(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return term indices and hashed features for each term and its space-padded byte n-grams."""
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    buffer = b" " + b"  ".join(encoded) + b" " * 8
    byte_term = np.repeat(
        np.arange(len(terms), dtype=np.int32), pc.binary_length(terms).to_numpy() + 2
    )
    byte_windows = np.ndarray(len(byte_term), "<u8", buffer, strides=1)

    term_indices = [np.arange(len(terms), dtype=np.int32)]
    features = [(string_hashes(terms) % NUM_FEATURES).astype(np.int32)]
    for size in GRAM_BYTES:
        starts = np.flatnonzero(byte_term[: 1 - size] == byte_term[size - 1 :])
        term_indices.append(byte_term[starts])
        features.append(
            (mix64(byte_windows[starts] % (1 << 8 * size)) % NUM_FEATURES).astype(
                np.int32
            )
        )
    return np.concatenate(term_indices), np.concatenate(features)


def _select_discriminative_features(
    bags: DocumentBags, is_positive: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most over-represented in positive documents, with their scores.

    Scores are log-likelihood ratios (LLR). Each term is counted once per document.
    """
    doc_indices, term_indices = _distinct_pairs(
        bags.sentence_document[bags.word_sentence], bags.word_term
    )
    pos_counts, neg_counts = (
        _sum_by_group(
            bags.gram_feature,
            np.bincount(class_terms, minlength=bags.terms)[bags.gram_term],
            NUM_FEATURES,
        )
        for class_terms in (
            term_indices[is_positive[doc_indices]],
            term_indices[~is_positive[doc_indices]],
        )
    )
    base_rate = pos_counts.sum() / max(pos_counts.sum() + neg_counts.sum(), 1)
    features = np.flatnonzero(pos_counts * (1 - base_rate) > neg_counts * base_rate)
    pos_counts = pos_counts[features]
    neg_counts = neg_counts[features]
    pos_rate = pos_counts / (pos_counts + neg_counts)
    llr = pos_counts * np.log(pos_rate / base_rate) + neg_counts * np.log(
        (1 - pos_rate + 1e-12) / (1 - base_rate)
    )
    top_indices = np.argsort(-llr, kind="stable")[: min(max_features, (llr > 0).sum())]
    return features[top_indices], llr[top_indices]

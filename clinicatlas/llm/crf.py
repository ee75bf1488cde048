"""A linear-chain conditional random field for word-level language identification (King and Abney, 2013)."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicatlas.llm.batches import TokenizedTexts, lengths_to_offsets

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_MIN_COUNT = 3
_WORDS_PER_BATCH = 2**14
# Keep every label's probability above zero to avoid float32 underflow.
_SCORE_FLOOR = -30.0

_MAX_RUN_LENGTH = 48
_RUNS_PER_CHAIN = 3
_CHAINS_PER_STEP = 128
_EPOCHS = 3
_MIN_STEPS = 30
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_DECAY = 0.01


def extract_letters(words: pa.Array) -> pa.Array:
    """Return each word's lowercased letters and combining marks, or an empty string if it has no letters."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"^\PL+|[^\pL\pM]+", ""))


def forward_backward(
    potentials: np.ndarray,
    words: TokenizedTexts,
    transitions: np.ndarray,
    count_transitions: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and, if ``count_transitions`` is set, the expected transition counts.

    ``potentials`` has one row per vocabulary entry. Both it and ``transitions`` are in linear space, not log space.
    All chains are processed in lockstep, longest first, so the words of each time step are contiguous.
    """
    lengths = np.diff(words.offsets)
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    offsets = lengths_to_offsets(active_counts)
    step = np.repeat(np.arange(len(active_counts)), active_counts)
    word_idx = (
        words.offsets[np.argsort(-lengths, kind="stable")][
            np.arange(len(step)) - offsets[step]
        ]
        + step
    )
    # For each time step after the first: the previous step's start offset, then its own start and end offsets.
    step_bounds = [
        memoryview(part) for part in (offsets[:-2], offsets[1:-1], offsets[2:])
    ]

    emissions = potentials[words.ids[word_idx]]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    ones = np.ones_like(transitions)
    for prev_start, start, stop in zip(*step_bounds):
        alpha = forward[start:stop]
        alpha *= forward[prev_start : prev_start + stop - start].dot(transitions)
        alpha /= alpha.dot(ones)

    expected = np.zeros_like(transitions)
    transitions_t = transitions.T.copy()
    for prev_start, start, stop in zip(*map(reversed, step_bounds)):
        weighted_beta = emissions[start:stop] * backward[start:stop]
        weighted_beta /= weighted_beta.dot(ones)
        prev_beta = weighted_beta.dot(
            transitions_t, out=backward[prev_start : prev_start + stop - start]
        )
        if count_transitions:
            prev_alpha = forward[prev_start : prev_start + stop - start]
            expected += (
                prev_alpha / (prev_alpha * prev_beta).dot(ones)
            ).T @ weighted_beta
    forward *= backward
    forward /= forward.dot(ones)
    backward[word_idx] = forward
    return backward, expected * transitions


@dataclass
class LanguageCrf:
    """Hashed feature weights, transition weights, and a lexicon mapping words to their most frequent language."""

    languages: list[str]
    lexicon: pa.Table
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract n-gram, affix and lexicon features from ``extract_letters`` output, as word and feature indices."""
        padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy() + 2
        offsets = lengths_to_offsets(lengths)
        char_to_word = np.repeat(np.arange(len(words)), lengths)
        remaining_chars = offsets[char_to_word + 1] - np.arange(len(char_to_word))

        word_idx = []
        features = []
        ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
        for size in range(1, _MAX_AFFIX_LENGTH + 2):
            ngram_hashes = (ngram_hashes[:-1] + code_points[size - 1 :]) * np.uint32(
                0x9E3779B1
            )
            if size <= _MAX_NGRAM_LENGTH:
                starts = np.flatnonzero(remaining_chars >= size)
            else:
                starts = np.append(
                    offsets[:-1][lengths >= size], offsets[1:][lengths > size] - size
                )
            word_idx.append(char_to_word[starts])
            features.append(ngram_hashes[starts] >> (32 - _FEATURE_BITS))

        lexicon_idx = pc.index_in(words, self.lexicon["word"])
        word_idx.append(np.flatnonzero(lexicon_idx.is_valid()))
        features.append(
            2**_FEATURE_BITS
            + self.lexicon["label"].take(lexicon_idx.drop_null()).to_numpy()
        )
        return np.concatenate(word_idx), np.concatenate(features)

    def potentials(self, word_idx: np.ndarray, features: np.ndarray) -> np.ndarray:
        scores = np.stack(
            [np.bincount(word_idx, weights.take(features)) for weights in self.weights]
        )
        return np.ascontiguousarray(
            np.exp(np.maximum(scores - scores.max(axis=0), _SCORE_FLOOR)).T, np.float32
        )

    def label(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word language probabilities and a has-letters mask. Words without letters use only context."""
        letters = extract_letters(words.vocabulary)
        potentials = np.empty((len(letters), len(self.languages)), np.float32)
        for start in range(0, len(letters), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            potentials[batch_slice] = self.potentials(
                *self.features(letters[batch_slice])
            )
        has_letters = pc.binary_length(letters).to_numpy() > 0
        potentials[~has_letters] = 1
        return (
            forward_backward(potentials, words, np.exp(self.transitions))[0],
            has_letters[words.ids],
        )


def _build_lexicon(examples: Sequence[tuple[int, list[str]]]) -> pa.Table:
    counts = Counter((word, label) for label, words in examples for word in set(words))
    labels = {
        word: label
        for (word, label), count in reversed(counts.most_common())
        if count >= _LEXICON_MIN_COUNT
    }
    return pa.table(
        {
            "word": pa.array(list(labels), pa.string()),
            "label": pa.array(labels.values(), pa.int64()),
        }
    )


def _generate_code_switched_batches(
    examples: Sequence[tuple[int, list[str]]], seed: int
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    """Yield batches of code-switched chains with per-word labels, built from shuffled runs of monolingual examples."""
    rng, runs = np.random.default_rng(seed), []
    for label, words in examples:
        while words:
            length = int(_MAX_RUN_LENGTH ** rng.random())
            runs.append((label, words[:length]))
            words = words[length:]
    rng.shuffle(runs)
    for start in range(0, len(runs), _RUNS_PER_CHAIN * _CHAINS_PER_STEP):
        labels, texts = zip(*runs[start : start + _RUNS_PER_CHAIN * _CHAINS_PER_STEP])
        encoded = pa.array(
            [word for text in texts for word in text]
        ).dictionary_encode()
        run_offsets = lengths_to_offsets([len(text) for text in texts])
        chain_offsets = np.append(run_offsets[:-1:_RUNS_PER_CHAIN], run_offsets[-1])
        yield TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), chain_offsets
        ), np.repeat(labels, np.diff(run_offsets))


def fit_crf(examples: Sequence[tuple[str, list[str]]], seed: int = 0) -> LanguageCrf:
    """Train a CRF on (language, words) pairs by maximising the conditional likelihood with AdaGrad."""
    examples = [
        (lang, extract_letters(pa.array(words, pa.string())).to_pylist())
        for lang, words in examples
    ]
    languages = sorted({lang for lang, words in examples if any(words)})
    examples = [
        (languages.index(lang), list(filter(None, words)))
        for lang, words in examples
        if any(words)
    ]
    n_labels = len(languages)
    weights = np.zeros((n_labels, 2**_FEATURE_BITS + n_labels), np.float32)
    transitions = np.zeros((n_labels, n_labels), np.float32)
    model = LanguageCrf(languages, _build_lexicon(examples), weights, transitions)

    batches = list(_generate_code_switched_batches(examples, seed))
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    for words, labels in islice(
        cycle(batches), max(_EPOCHS * len(batches), _MIN_STEPS)
    ):
        word_idx, features = model.features(words.vocabulary)
        marginals, expected = forward_backward(
            model.potentials(word_idx, features), words, np.exp(transitions), True
        )
        active_features = np.flatnonzero(np.bincount(features))
        for label in range(n_labels):
            errors = np.bincount(words.ids, (labels == label) - marginals[:, label])
            grad = (
                np.bincount(features, errors[word_idx])[active_features]
                - _DECAY * weights[label, active_features]
            )
            weight_grad_sq[label, active_features] += grad**2
            weights[label, active_features] += (
                _LEARNING_RATE * grad / np.sqrt(weight_grad_sq[label, active_features])
            )

        non_initial_idx = np.delete(np.arange(len(labels)), words.offsets[:-1])
        grad = -expected
        np.add.at(grad, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1)
        transition_grad_sq += grad**2
        transitions += _TRANSITION_LEARNING_RATE * grad / np.sqrt(transition_grad_sq)
    return model

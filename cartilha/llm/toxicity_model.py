"""The toxicity classifier: what its recurrent network reads, and how it learns from whole texts.

Each word enters the network as a vector of its own and two that are summed over its characters:
over its prefixes and over its 4-grams. So unseen spellings of a known stem count too. A text is
read in overlapping windows and is as toxic as its worst one. Labels name texts and not windows, so
training alternates between finding each text's worst window and fitting the network to those.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartilha.llm.batches import (
    sizes_to_offsets,
    sliding_view,
    parent_indices,
    concat_ranges,
    iter_text_chunks,
)
from cartilha.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from cartilha.llm.words import SPACE_BYTE, Words

# Each kind of feature is hashed into 2 ** SLOT_BITS slots.
FEATURE_KINDS = ("words", "prefixes", "grams")
SLOT_BITS = 21
PREFIX_BYTES = np.array([4, 5, 6, 7, 8], np.uint64)
WINDOW_BATCH_SIZE = 1024

# How many different words of one text may testify for a feature that they share.
MAX_VOTES = 5


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the model and the course of its training."""

    window: int = 48
    stride: int = 36
    embedding: int = 4
    hidden: int = 8
    vocabulary: int = 4096
    rounds: int = 4
    steps_per_round: int = 80
    batch: int = 64
    learning_rate: float = 0.02
    input_noise: float = 0.1
    seed: int = 0


def hash_features(words: Words, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all features of a kind, word after word, and where each word's slots end.

    A 4-gram may include the space before or after its word. Slot 0 stands for no feature: a 4-gram
    that spans two words, or a prefix longer than its word.
    """
    counted = np.arange(1, len(words) + 1)
    if kind == "words":
        return _slots(words.hashes()), counted
    if kind == "prefixes":
        prefixes = sliding_view(words.data, "<u8")[words.starts, None] << (
            64 - 8 * PREFIX_BYTES
        )
        fits = (words.ends - words.starts)[:, None] >= PREFIX_BYTES.view(np.int64)
        return (_slots(prefixes) * fits).ravel(), counted * len(PREFIX_BYTES)
    in_word = words.data != SPACE_BYTE
    return (
        _slots(sliding_view(words.data, "<u4")) * (in_word[1:-2] & in_word[2:-1]),
        words.ends,
    )


def _slots(features: np.ndarray) -> np.ndarray:
    return (features * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(
        np.int64
    )


@dataclass(frozen=True)
class Encoded:
    """Texts as the network needs them: by kind, each known feature's word and embedding row."""

    bounds: np.ndarray
    features: dict[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def joined(cls, parts: list["Encoded"]) -> "Encoded":
        shifts = sizes_to_offsets([part.bounds[-1] for part in parts])
        features = {
            kind: (
                np.concatenate(
                    [p.features[kind][0] + shift for p, shift in zip(parts, shifts)]
                ),
                np.concatenate([p.features[kind][1] for p in parts]),
            )
            for kind in FEATURE_KINDS
        }
        return cls(
            sizes_to_offsets(np.concatenate([np.diff(p.bounds) for p in parts])),
            features,
        )

    def windows(self, settings: TrainingConfig) -> tuple[np.ndarray, np.ndarray]:
        """Rows of (first word, end) for windows that cover every word, and the text of each."""
        beyond = np.maximum(np.diff(self.bounds) - settings.window, 0)
        counts = np.where(np.diff(self.bounds) > 0, 1 - (-beyond // settings.stride), 0)
        texts = parent_indices(counts)
        firsts = self.bounds[texts] + np.minimum(
            concat_ranges(0, counts) * settings.stride, beyond[texts]
        )
        ends = np.minimum(firsts + settings.window, self.bounds[texts + 1])
        return np.stack([firsts, ends], axis=1), texts

    def within(
        self, windows: np.ndarray, kind: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The step, window and embedding row of every feature of a kind inside the windows."""
        words, rows = self.features[kind]
        low, high = np.searchsorted(words, windows.T)
        found = concat_ranges(low, high - low)
        window = parent_indices(high - low)
        return words[found] - windows[window, 0], window, rows[found]


@dataclass
class ToxicityModel:
    """`rows` maps each kind's slots to its rows of `embeddings`; 0 is for unknown features."""

    settings: TrainingConfig
    rows: dict[str, np.ndarray]
    embeddings: Weights
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of its most toxic window; 0 for a text without words."""
        found = [np.zeros(0)]
        for chunk in iter_text_chunks(texts):
            encoded = self.encode(Words.of(chunk))
            windows, owner = encoded.windows(self.settings)
            worst = np.full(len(chunk), -np.inf)
            np.maximum.at(worst, owner, self.logits(encoded, windows))
            found.append(sigmoid(worst))
        return np.concatenate(found)

    def encode(self, words: Words) -> Encoded:
        features = {}
        for kind in FEATURE_KINDS:
            slots, ends = hash_features(words, kind)
            rows = self.rows[kind].take(slots)
            known = np.flatnonzero(rows > 0)
            features[kind] = ends.searchsorted(known, side="right"), rows[known]
        return Encoded(words.bounds, features)

    def logits(self, encoded: Encoded, windows: np.ndarray) -> np.ndarray:
        starts = range(0, len(windows), WINDOW_BATCH_SIZE)
        parts = (
            self.inputs(encoded, windows[start : start + WINDOW_BATCH_SIZE])
            for start in starts
        )
        return np.concatenate(
            [np.zeros(0), *(ForwardPass(self.weights, *part).logits for part in parts)]
        )

    def inputs(
        self, encoded: Encoded, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The network's input for these windows, and the mask of their words."""
        steps, count = self.settings.window, len(windows)
        inputs = np.zeros(
            (steps, len(FEATURE_KINDS), self.settings.embedding, count), np.float32
        )
        for part, kind in enumerate(FEATURE_KINDS):
            step, window, rows = encoded.within(windows, kind)
            for feature, values in enumerate(self.embeddings[kind][rows].T):
                sums = np.bincount(step * count + window, values, steps * count)
                inputs[:, part, feature] = sums.reshape(steps, count)
        mask = (np.arange(steps)[:, None] < windows[:, 1] - windows[:, 0]).astype(
            np.float32
        )
        return inputs.reshape(steps, -1, count), mask


def fit(
    texts: pa.Array, toxic: np.ndarray, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on labelled texts. Unless both labels come with words, nothing is judged toxic."""
    random = np.random.default_rng(settings.seed)
    weights = init_weights(
        len(FEATURE_KINDS) * settings.embedding, settings.hidden, random
    )
    model = ToxicityModel(settings, {}, {}, weights)
    chunks = [Words.of(chunk) for chunk in iter_text_chunks(texts)] or [Words.of(texts)]
    for kind in FEATURE_KINDS:
        slots, evidence = _build_vocabulary(chunks, toxic, kind, settings.vocabulary)
        model.rows[kind] = np.zeros(
            1 << SLOT_BITS, np.min_scalar_type(settings.vocabulary)
        )
        model.rows[kind][slots] = np.arange(1, len(slots) + 1)
        table = np.zeros((len(slots) + 1, settings.embedding), np.float32)
        table[1:, 0] = evidence
        model.embeddings[kind] = table

    encoded = Encoded.joined([model.encode(chunk) for chunk in chunks])
    windows, owner = encoded.windows(settings)
    if len(set(toxic[owner])) < 2:
        weights["output"][:], weights["output_bias"][:] = 0, -np.inf
        return model

    # Embeddings learn slowly, or a small sample's windows would simply be memorised.
    optimisers = Adam(settings.learning_rate), Adam(settings.learning_rate / 10)
    clean = np.flatnonzero(~toxic[owner])
    quarter = settings.batch // 4
    for round_number in range(settings.rounds):
        judge = ToxicityModel.logits if round_number else _sum_window_evidence
        suspicion = judge(model, encoded, windows)
        worst = np.lexsort((suspicion, owner))[np.diff(owner, append=-1) != 0]
        worst = worst[np.argsort(-suspicion[worst], kind="stable")]
        guilty = worst[toxic[owner[worst]]]
        innocent = worst[~toxic[owner[worst]]]
        # Most of a corpus is clean, and a long text has many windows in which to be misjudged.
        pools = guilty, innocent[: len(innocent) // 20 + 1], innocent, clean
        for _ in range(settings.steps_per_round):
            picked = np.concatenate([random.choice(pool, quarter) for pool in pools])
            _train_step(
                model,
                encoded,
                windows[picked],
                toxic[owner[picked]],
                random,
                *optimisers
            )
    return model


def _build_vocabulary(
    chunks: list[Words], toxic: np.ndarray, kind: str, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The slots worth an embedding, and the evidence from -1 to 1 with which each starts out.

    They are those whose rates in toxic and clean texts differ by a factor of e at least, either
    way, and by more than the luckiest of so many features would show by chance.
    """
    firsts = sizes_to_offsets([len(chunk.bounds) - 1 for chunk in chunks])
    parts = (
        _count_feature_votes(chunk, kind, toxic[first:])
        for chunk, first in zip(chunks, firsts)
    )
    seen, votes, labels = map(np.concatenate, zip(*parts))
    slots = np.flatnonzero(np.bincount(seen, minlength=1 << SLOT_BITS)[1:] > 1) + 1
    hits, misses = (
        np.bincount(seen[side], votes[side], 1 << SLOT_BITS)[slots]
        for side in (labels, ~labels)
    )

    # Long texts hold more features, so chance is the toxic texts' share of all votes.
    chance = (votes[labels].sum() + 1) / (votes.sum() + 2)
    rate = np.clip(hits / (hits + misses), 1e-9, 1 - 1e-9)
    surprise = hits * np.log(rate / chance) + misses * np.log((1 - rate) / (1 - chance))
    log_ratio = np.log((hits / chance + 1) / (misses / (1 - chance) + 1))
    trust = np.clip(surprise - np.log(len(slots) + 1) + 1, 0, 2) / 2
    evidence = trust * np.sign(log_ratio) * np.clip(abs(log_ratio) - 2, 0, 1)
    telling = np.flatnonzero((trust > 0) & (abs(log_ratio) > 1))
    best = telling[np.argsort(-surprise[telling], kind="stable")[:size]]
    return slots[best], evidence[best]


def _count_feature_votes(
    words: Words, kind: str, toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each feature of each text: its slot, its votes and the text's label.

    Every distinct word with the feature is a vote. So a stem that a text uses with many endings
    stands out even among few texts, and a word that is merely repeated does not.
    """
    slots, ends = hash_features(words, kind)
    texts = parent_indices(np.diff(words.bounds))
    _, distinct = np.unique(words.hashes() + texts.astype(np.uint64), return_index=True)
    sizes = np.diff(ends, prepend=0)[distinct]
    features = slots[concat_ranges(ends[distinct] - sizes, sizes)]
    pairs, votes = np.unique_counts(
        texts[distinct].repeat(sizes) << SLOT_BITS | features
    )
    seen = (pairs % (1 << SLOT_BITS)).astype(np.int32)
    return (
        seen,
        np.minimum(votes, MAX_VOTES).astype(np.uint8),
        toxic[pairs >> SLOT_BITS],
    )


def _sum_window_evidence(
    model: ToxicityModel, encoded: Encoded, windows: np.ndarray
) -> np.ndarray:
    """Ranks the windows before the network can."""
    total = np.zeros(len(windows))
    for kind in FEATURE_KINDS:
        _, window, rows = encoded.within(windows, kind)
        total += np.bincount(window, model.embeddings[kind][rows, 0], len(windows))
    return total


def _train_step(
    model: ToxicityModel,
    encoded: Encoded,
    windows: np.ndarray,
    toxic: np.ndarray,
    random: np.random.Generator,
    for_network: Adam,
    for_embeddings: Adam,
) -> None:
    """One step down the cross-entropy of a batch of windows, read through noise."""
    inputs, mask = model.inputs(encoded, windows)
    inputs += model.settings.input_noise * random.standard_normal(
        inputs.shape, np.float32
    )
    run = ForwardPass(model.weights, inputs, mask, traced=True)
    by_weight, by_input = run.gradients((sigmoid(run.logits) - toxic) / len(windows))
    by_embedding = {
        kind: np.zeros_like(table) for kind, table in model.embeddings.items()
    }
    for kind, part in zip(
        FEATURE_KINDS, np.split(by_input, len(FEATURE_KINDS), axis=1)
    ):
        step, window, rows = encoded.within(windows, kind)
        np.add.at(by_embedding[kind], rows, part[step, :, window])
    for_network.update(model.weights, by_weight)
    for_embeddings.update(model.embeddings, by_embedding)

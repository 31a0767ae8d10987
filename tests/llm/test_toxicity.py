"""Check the recurrent network's gradients and evaluate the classifier on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm.recurrent import ForwardPass, init_weights
from cartilha.llm.toxicity import drop_toxic, score_toxicity, toxicity_report
from cartilha.llm.toxicity_model import Encoded, TrainingConfig, fit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_toxic_text,
    make_prose,
    write_documents,
    write_table,
)

pytestmark = pytest.mark.side_by_side

IS_TOXIC = np.arange(400) % 4 == 0
TEXTS = [
    make_toxic_text(i) if toxic else make_prose(i, 80)
    for i, toxic in enumerate(IS_TOXIC)
]


@pytest.fixture(scope="module")
def model():
    return fit(pa.array(TEXTS), IS_TOXIC)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = (np.arange(5)[:, None] < [5, 1, 3, 4]).astype(float)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, traced=True
    ).gradients(logit_grads)
    values_and_grads = [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]
    for values, gradient in values_and_grads:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    windows, text_indices = Encoded(np.array([0, 0, 5, 70]), {}).windows(
        TrainingConfig(window=32, stride=24)
    )
    assert windows.tolist() == [[0, 5], [5, 37], [29, 61], [38, 70]]
    assert text_indices.tolist() == [1, 2, 2, 2]


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    held_out = np.array(
        [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))]
    )

    def run_report(name, labels):
        ids = [*range(400), None, 3]
        write_table(tmp_path / name, "labels", doc_id=ids, toxic=[*labels, 1, None])
        return collect_sorted_by_id(
            toxicity_report(spark, write_documents(tmp_path / name, TEXTS))
        )

    rows = run_report("true", IS_TOXIC.astype(int))
    assert [row.held_out for row in rows] == held_out.tolist()
    assert (
        np.mean([row.predicted == IS_TOXIC[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert run_report("flipped", (IS_TOXIC ^ held_out).astype(int)) == rows


def test_detects_unseen_spelling_at_any_position_in_long_text(model):
    words = make_prose(999, 60_000).split()
    positions = [0, random.Random(1).randrange(len(words)), len(words)]
    texts = [
        " ".join([*words[:i], "GRUMBLEWIT", "snarfling!", *words[i:]])
        for i in positions
    ]
    assert (model.scores(pa.array([*texts, " ".join(words)])) >= 0.5).tolist() == [
        1,
        1,
        1,
        0,
    ]


def test_learns_stem_with_varied_suffixes_from_three_examples():
    def make_rare_insult_text(seed):
        suffixes = random.Random(seed).sample(SYLLABLES, 5)
        return " ".join(
            f"{make_prose(seed + i, 8)} quagmir{suffix}"
            for i, suffix in enumerate(suffixes)
        )

    rare_texts = [make_rare_insult_text(seed) for seed in range(2000, 2130, 10)]
    classifier = fit(pa.array(TEXTS + rare_texts[:3]), np.append(IS_TOXIC, [True] * 3))
    assert (classifier.scores(pa.array(rare_texts[3:])) >= 0.5).all()
    assert (
        classifier.scores(
            pa.array([make_prose(seed, 80) for seed in range(3000, 3100)])
        )
        < 0.5
    ).all()


def test_scores_edge_cases_and_duplicates_and_drops_only_toxic_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, *[make_toxic_text(1000), make_prose(1001, 50)] * 2]
    docs = make_documents(spark, texts, [None] * len(texts))
    scored_rows = assert_columns_preserved(score_toxicity(docs, model), "toxicity")
    assert all(row.toxicity == 0 for row in scored_rows if not row.text)
    clean_rows = assert_columns_preserved(drop_toxic(docs, model))
    assert len(clean_rows) == len(texts) - 2 and make_toxic_text(1000) not in {
        row.text for row in clean_rows
    }


def test_single_class_training_data_yields_zero_scores():
    assert not fit(pa.array(TEXTS[:9]), np.ones(9, bool)).scores(pa.array(TEXTS)).any()

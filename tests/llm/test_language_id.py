import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loanloom.llm.byte_network import ByteNetwork
from loanloom.llm.language_id import (
    filter_by_language,
    fit_language_model,
    predict_language,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"kato": "ka to mi su", "komu": "ko ta mu si", "дома": "до ма ни ку"}


def generate_sentence(language: str, seed: int, num_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_sentence(lang, i))
        for lang, count in zip(SYLLABLES, (900, 30, 5))
        for i in range(count)
    ]
    return frame(
        spark,
        LABELLED_SCHEMA,
        [*rows, *rows[:1] * 500, (None, "text"), ("none", None), ("digits", "123")],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_documents=60, steps=120)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(layer.astype(float) for layer in ByteNetwork.untrained(3, 2, rng))
    )
    windows = rng.integers(0, 256, (5, 20)).astype(np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss(net: ByteNetwork) -> float:
        return -np.log(net.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        layer = getattr(network, name)
        perturbation = (
            1e-7
            * rng.normal(size=layer.shape)
            * (layer != 0 if name == "filters" else 1)
        )
        loss_delta = compute_loss(
            network._replace(**{name: layer + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_learns_underrepresented_languages(spark, model):
    assert model.languages == sorted(SYLLABLES)
    holdout_rows = [
        (lang, generate_sentence(lang, 1000 + i, 4).title())
        for lang in SYLLABLES
        for i in range(30)
    ]
    predictions = predict_language(
        frame(spark, LABELLED_SCHEMA, holdout_rows), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.repartition(7), max_documents=60, steps=120
    )
    assert all(
        (expected == actual).all()
        for expected, actual in zip(model.network, refitted_model.network)
    )


def test_scores_full_text_and_labels_text_without_letters_undetermined(spark, model):
    mixed_language_text = (
        generate_sentence("kato", 0, 20_000)
        + " "
        + generate_sentence("komu", 0, 60_000)
    )
    df = documents(
        spark,
        [mixed_language_text, None, "", "12 + 3 😀", "ДОМА ДОМА дома дома"],
        partitions=1,
    )
    predictions = collect_sorted(predict_language(df, model))
    assert [row.lang_pred for row in predictions] == [
        "komu",
        "und",
        "und",
        "und",
        "дома",
    ]
    assert [row.score for row in predictions[:4]] == [
        pytest.approx(0.75, abs=0.02),
        0,
        0,
        0,
    ]
    assert collect_rows(
        filter_by_language(df, model, min_score=0).select("doc_id")
    ) == [(0,), (4,)]
    assert collect_rows(
        filter_by_language(df, model, min_score=0.8).select("doc_id")
    ) == [(4,)]
    assert collect_rows(filter_by_language(df, model, ["komu"]).select("doc_id")) == [
        (0,)
    ]


def test_rejects_text_in_unseen_script(spark, model):
    mostly_known_script = generate_sentence("kato", 0, 15) + " καλημερίζω"
    df = documents(
        spark,
        [
            "η βάρκα έφυγε",
            "渡し船は朝に出た",
            mostly_known_script,
            generate_sentence("дома", 9),
        ],
    )
    predictions = collect_sorted(predict_language(df, model))
    assert all(row.lang_pred in SYLLABLES for row in predictions)
    assert [row.score for row in predictions] == pytest.approx([0, 0, 0.9, 1], abs=0.03)
    assert collect_rows(filter_by_language(df, model).select("doc_id")) == [(2,), (3,)]


def test_handles_empty_inputs_single_language_and_extra_columns(spark, model):
    df = with_conflicting_columns(
        documents(spark, [generate_sentence("kato", 0)] * 2)
    ).withColumn("score", lit("?"))
    assert_conflicting_columns_preserved(predict_language(df, model))
    assert filter_by_language(df, model).collect() == df.collect()
    assert predict_language(documents(spark, []), model).count() == 0
    for training_rows, expected in (([], ("und", 0)), ([("only", "x")], ("only", 1))):
        predictions_df = predict_language(
            df, fit_language_model(frame(spark, LABELLED_SCHEMA, training_rows))
        )
        assert (
            collect_rows(predictions_df.select("lang_pred", "score")) == [expected] * 2
        )

"""Test word deobfuscation and toxicity scoring on unseen texts. All texts are synthetic test data."""

import random
from itertools import groupby, product

import pytest

from tallyhouse.llm import deobfuscation
from tallyhouse.llm.toxicity import (
    CueCounter,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.frames import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("idiot", "stupid", "loser", "worthless")
NEUTRAL_WORDS = ("a", "book", "will", "see", "class", "stop", "idea", "close")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!d!ot!!": "idiot!!",
    "$tup1d": "stupid",
    "1053r": "loser",
    "w0rthl3$$": "worthless",
    "I D I O T": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l_o_s_e_r": "loser",
    "w o r t h l e s s": "worthless",
    "a l 0 s 3 r": "a loser",
    "stuuuuupiiiid": "stupid",
    "iidiot": "idiot",
    "worthlesssss": "worthless",
    "l0000ser": "loser",
}


def make_text(seed, insults=()):
    rng = random.Random(seed)
    words = [
        *prose(seed, rng.randint(20, 200)).split(),
        *rng.choices(NEUTRAL_WORDS, k=5),
        *insults,
    ]
    rng.shuffle(words)
    return " ".join(words)


def make_examples(seeds):
    return [
        (
            seed,
            make_text(
                seed, random.Random(seed).choices(INSULTS, k=max(0, 2 - seed % 8))
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 8 < 2)) for seed in range(1000, 1400)] + [
        (None, 1),
        (5, None),
        (9999, 1),
        (1000, 0),
    ]
    train_df = documents(
        spark, make_examples(range(1000, 1400)) + make_edge_case_rows()
    )
    return fit_toxicity_model(train_df, documents(spark, labels, LABELS_SCHEMA))


@pytest.fixture(scope="module")
def restore(model):
    restorer = deobfuscation.Restorer(model.character_model)
    return lambda text: restorer.restore(text.encode())


def test_restores_obfuscated_words(restore):
    assert {
        obfuscated: restore(obfuscated) for obfuscated in OBFUSCATIONS
    } == OBFUSCATIONS


def test_unobfuscated_text_is_unchanged(restore):
    text = "a book will see class, stop! close!!! in 2020 at $5 | 1 2 3 + été 中文"
    assert restore(text) == text


@pytest.mark.parametrize("written", ["1d111ot", "b00k$", "s e e 1", "c|@$$", "wiii11"])
def test_decoder_finds_minimum_cost_path(model, restore, written):
    def compute_path_cost(path):
        total = sum(channel_cost for _, _, channel_cost in path)
        context = 0
        for symbol in [*(symbol for _, symbols, _ in path for symbol in symbols), 0]:
            total += model.character_model[context * 32 + symbol]
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    runs = [(char, len(list(repeats))) for char, repeats in groupby(written)]
    lattice = [
        deobfuscation._get_candidate_decodings(*run, index == 0, index == len(runs) - 1)
        for index, run in enumerate(runs)
    ]
    assert restore(written) == "".join(
        decoding for decoding, _, _ in min(product(*lattice), key=compute_path_cost)
    )


def test_classifies_unseen_and_obfuscated_texts(spark, model):
    obfuscated_rows = [
        (-8 * (seed + 1), f"{prose(seed, 60)} {word}, {word}")
        for seed, word in enumerate(OBFUSCATIONS)
    ]
    rows = make_examples(range(2000, 2200)) + obfuscated_rows
    predictions_df = score_toxicity(documents(spark, rows), model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (seed, seed % 8 < 2) for seed, _ in rows
    )


def test_drops_long_text_with_trailing_insults_and_preserves_edge_case_rows(
    spark, model
):
    df = documents(
        spark,
        [*make_edge_case_rows(), (777, f"{prose(1, 30_000)} stupid worthless idiot")],
    )
    assert to_multiset(drop_toxic(df, model)) == to_multiset(
        df.filter("doc_id IS DISTINCT FROM 777")
    )


def test_generalises_from_few_highly_toxic_examples_to_milder_texts(spark):
    insults = (*INSULTS, "fool", "jerk", "creep", "nitwit")
    toxic_rows = [
        (seed, make_text(seed, random.Random(seed).sample(insults, 6)))
        for seed in range(12)
    ]
    clean_rows = [(seed, make_text(seed)) for seed in range(12, 120)]
    labels_df = documents(
        spark, [(seed, int(seed < 12)) for seed in range(120)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, toxic_rows + clean_rows), labels_df)

    test_rows = [
        (seed, make_text(seed, random.Random(seed).sample(insults, seed % 2 * 2)))
        for seed in range(200, 300)
    ]
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(documents(spark, test_rows), model)
        .filter("score >= 0.5")
        .collect()
    }
    assert flagged_ids <= set(range(201, 300, 2)) and len(flagged_ids) >= 45


def test_cues_match_only_at_word_start():
    counter = CueCounter(["ass ", "idio", "ass"])
    assert counter.evidence("class ass, idioms") == {0: 1, 1: 1, 2: 1}
    assert counter.evidence("assets") == {2: 1}


def test_model_fitted_on_empty_input_flags_nothing(spark):
    model = fit_toxicity_model(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert all(
        0 <= row.score < 0.5
        for row in score_toxicity(
            documents(spark, make_edge_case_rows()), model
        ).collect()
    )

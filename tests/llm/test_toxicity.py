import cProfile
import random

import pandas as pd
import pyarrow as pa
import pytest

from orderstrata.llm import viterbi
from orderstrata.llm.queries import toxicity_scores
from orderstrata.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tests.llm.corpus import (
    create_documents,
    generate_text,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# The insults and their obfuscations are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "trash"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0$3R": "loser",
    "tr@sh!": "trash!",
    "st*pid": "stupid",
    "s t u p i d": "stupid",
    "i.d.1.o.t": "idiot",
    "l o s e r t r a s h": "loser trash",
    "stuuuuupid": "stupid",
    "looooseeeerrr": "loser",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "tr\N{CYRILLIC SMALL LETTER A}sh": "trash",
    "\N{FULLWIDTH LATIN SMALL LETTER L}oser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} {rng.choice(INSULTS) * toxic} {generate_text(9, -doc_id)}",
        )
        for doc_id, toxic in labels
    ]
    docs = with_clashing_columns(
        create_documents(spark, [*rows, rows[0], (None, "no id"), (900, None)])
    )
    return ToxicityModel.fit(
        docs,
        table(
            spark,
            [*labels, (0, 0), (None, 1), (1, None), (900, 0), (901, 1)],
            LABELS_SCHEMA,
        ),
    )


def test_restores_obfuscated_words(model):
    texts = pa.array(
        [f"bade {obfuscation} lima" for obfuscation in OBFUSCATIONS]
        + list(OBFUSCATIONS)
    )
    expected = [
        f"bade {plain_text} lima" for plain_text in OBFUSCATIONS.values()
    ] + list(OBFUSCATIONS.values())
    assert model.deobfuscator.value.restore(texts).to_pylist() == expected


def test_normalizes_doubled_letters_split_words_and_long_separators(spark, model):
    # These obfuscations are synthetic test data.
    obfuscations = [
        "stuupid",
        "stuupiid",
        "stu pid",
        "st up id",
        "stu - pid",
        "5tu p1d",
        "s. t. u. p. i. d",
    ]
    texts = [
        f"bade {obfuscation} lima"
        for obfuscation in [*obfuscations, "  ".join("stupid"), " - ".join("5tup1d")]
    ]
    assert model.deobfuscator.value.restore(pa.array(texts)).to_pylist() == [
        "bade stupid lima"
    ] * len(texts)
    assert model.keep_clean(create_documents(spark, enumerate(texts))).collect() == []


def test_deobfuscation_is_vectorized(model):
    plain_texts = [
        f"{generate_text(3, seed)} stupid {generate_text(3, -seed)}"
        for seed in range(5_000)
    ]
    # This obfuscation is synthetic test data.
    texts = pa.array(["\n".join(plain_texts).replace("stupid", "$tup!d")])
    deobfuscator = model.deobfuscator.value
    deobfuscator.restore(pa.array(["builds the character tables"]))
    with cProfile.Profile() as profile:
        restored = deobfuscator.restore(texts)
    assert restored[0].as_py().count("stupid") == len(plain_texts)
    assert sum(entry.callcount for entry in profile.getstats()) < 10 * len(plain_texts)


def test_batched_lattice_decoding_matches_sequential_decoding(model, monkeypatch):
    # Synthetic random strings of letters, substitution characters and separators.
    rng = random.Random(0)
    texts = pa.array(
        [
            "".join(rng.choices("aabeiklostu013$!*.-  \n", k=rng.randrange(120)))
            for _ in range(600)
        ]
    )
    batched_result = model.deobfuscator.value.restore(texts)
    monkeypatch.setattr(viterbi, "MAX_SHARED_STEPS", 0)
    assert model.deobfuscator.value.restore(texts) == batched_result != texts


def test_plain_words_are_not_joined(model):
    texts = [
        generate_text(5_000, "plain"),
        " ".join(
            f"{generate_text(1, seed)} {insult}"
            for seed in range(50)
            for insult in INSULTS
        ),
    ]
    assert model.deobfuscator.value.restore(pa.array(texts)).to_pylist() == texts


def test_plain_text_is_only_lowercased(model):
    texts = ["Bade lima, 1337 + 42 = $5!", "Kabo!! Rune.", "привет, 世界 🙂", "", "\n"]
    assert model.deobfuscator.value.restore(pa.array(texts)).to_pylist() == [
        text.lower() for text in texts
    ]


def test_obfuscated_insults_score_high_regardless_of_text_length(spark, model):
    texts = [
        f"{generate_text(30, obfuscation)} {obfuscation}"
        for obfuscation in OBFUSCATIONS
    ] + [f"{generate_text(300_000, 0)} 1d10t"]
    scored = (
        create_documents(spark, enumerate(texts))
        .select(model.score(), model.restored())
        .collect()
    )
    assert all(
        score > 0.8 and restored.endswith(("!", *INSULTS)) for score, restored in scored
    )


def test_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, generate_text(50, "new")),
        (3, generate_text(100_000, 1)),
    ]
    clean_rows.append((4, "a" * 5_000 + "!" * 5_000))
    docs = with_clashing_columns(
        create_documents(spark, [*clean_rows, (2, "you idiot")])
    )
    assert model.keep_clean(docs).collect() == docs.collect()[:-1]
    assert docs.select(model.score()).first()[0] == pytest.approx(model.leak)


def test_stem_learned_from_two_toxic_texts_is_flagged_only_when_repeated(spark):
    # Synthetic insults share a stem that also occurs in one clean text; "quilt" repeats in only one toxic text.
    extra_words = {
        0: "zorxa zorxe zorxi zorxo",
        1: "zorxu zorxy zorxam zorxem" + " quilt" * 9,
        2: "zorxim",
    }
    docs = create_documents(
        spark,
        [
            (doc_id, f"{generate_text(30, doc_id)} {extra_words.get(doc_id, '')}")
            for doc_id in range(60)
        ],
    )
    model = ToxicityModel.fit(
        docs,
        table(
            spark, [(doc_id, int(doc_id < 2)) for doc_id in range(60)], LABELS_SCHEMA
        ),
    )
    texts = [
        "bade zorxul lima",
        "quilt quilt quilt quilt",
        "zorxul bade zorxol lima zorxil",
    ]
    assert [
        row.text
        for row in model.keep_clean(create_documents(spark, enumerate(texts))).collect()
    ] == texts[:2]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_score_is_constant_with_too_few_labels(spark, labels):
    docs = create_documents(spark, [(1, "one text"), (2, None)])
    model = ToxicityModel.fit(docs, table(spark, labels, LABELS_SCHEMA))
    scores = {score for (score,) in docs.select(model.score()).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_empty_input_returns_no_rows(spark):
    docs = create_documents(spark, [])
    assert (
        ToxicityModel.fit(docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        .keep_clean(docs)
        .collect()
        == []
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_precision_and_recall_on_held_out_labels(spark, data_root, scale):
    scored = toxicity_scores(spark, str(data_root / scale)).toPandas()
    assert (
        scored.predicted == (scored.score >= TOXICITY_THRESHOLD)
    ).all() and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(data_root / scale / "labels.parquet")
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() >= 0.9
        and true_positives / held_out.predicted.sum() >= 0.9
    )

import random
import re

import pytest

from orderstrata.llm.queries import passage_removal
from orderstrata.llm.substring_dedup import remove_repeated_spans
from tests.helpers import setting
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def deduplicate_by_brute_force(
    texts: dict[int, str], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize(
    "window, crowded_above, batch_rows",
    [(1, 5, 50), (7, 10_000, 7), (7, 2, 50), (50, 3, 9)],
)
def test_matches_brute_force_on_all_code_paths(
    spark, window, crowded_above, batch_rows
):
    rng = random.Random(window)
    passages = [
        generate_text(rng.randint(3, 2 * window + 3), seed) for seed in range(6)
    ] + ["a " * 70, "a b " * 40]

    def generate_fragment() -> str:
        return rng.choice(
            [
                rng.choice(passages),
                generate_text(3, rng.random()),
                " ".join(rng.choices("ab", k=9)),
            ]
        )

    texts = {
        doc_id: "\n".join(generate_fragment() for _ in range(rng.randint(0, 6)))
        for doc_id in rng.sample(range(-99, 999), 150)
    }
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        rows = remove_repeated_spans(
            create_documents(spark, texts.items()), window, crowded_above
        ).collect()
    assert {
        row.document.doc_id: WORD.findall(row.document.text) for row in rows
    } == deduplicate_by_brute_force(texts, window)
    assert all(
        row.n_words - row.n_removed == len(WORD.findall(row.document.text))
        for row in rows
    )


def test_handles_edge_case_rows_and_whitespace(spark):
    long_text = generate_text(200_000, "long")
    cases = [
        (1, "x y z", "x y z"),
        (1, "x y z", "x y z"),
        (None, "x y z p q r", "x y z p q r"),
        (2, " é\t\tx\ny  z\r\nend \n", " é\t\tend \n"),
        (2, "other words x y z", "other words "),
        (3, "X y z x\xa0y z p q r p q r", "X y z x\xa0y z p q r p q r"),
        (4, None, None),
        (5, "", ""),
        (6, long_text, long_text),
        (7, f"{long_text} tail", "tail"),
    ]
    docs = with_clashing_columns(create_documents(spark, [case[:2] for case in cases]))
    actual = [row.document for row in remove_repeated_spans(docs, 3).collect()]
    assert sorted(map(repr, (row[:2] for row in actual))) == sorted(
        repr((case[0], case[2])) for case in cases
    )
    assert all(list(row[2:]) == CLASHING_NAMES for row in actual)


def test_removes_same_span_from_all_duplicate_rows(spark):
    docs = create_documents(spark, [(1, "x y z")] + [(2, "own x y z words")] * 5_000)
    text_counts = (
        remove_repeated_spans(docs, 3).groupBy("document.text", "n_removed").count()
    )
    assert sorted(text_counts.collect()) == [("own words", 3, 5_000), ("x y z", 0, 1)]


def test_filtering_result_does_not_evaluate_udf_twice(spark, capsys):
    remove_repeated_spans(create_documents(spark, [(1, "x y z")])).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, data_root):
    actual = sorted(passage_removal(spark, str(data_root / "sf0.01")).collect())
    assert actual == run_reference_sql(data_root / "sf0.01", "passage_removal") and any(
        row.n_removed for row in actual
    )

import pandas as pd
import pytest

from orderstrata.llm import decontamination
from orderstrata.llm.decontamination import Decontaminator
from orderstrata.llm.queries import benchmark_contamination
from orderstrata.session import materialized
from tests.helpers import get_physical_plan, count_shuffled_rows, setting
from tests.llm.corpus import (
    create_documents,
    generate_text,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {}, and then {} walks another {} {} back to the farm. How far is that?"
QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "miles", "Mary", "Tom", 5, "miles")
SHORT_QUESTION = "which planet of our system has the most moons"
NUMERIC_QUESTION = "continue 2 3 5 7 11 13 17 19 23 29 31 37"


@pytest.fixture(scope="module")
def decontaminator(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (3, NUMERIC_QUESTION),
        (4, "yes or no"),
        (5, None),
    ]
    items.append((None, generate_text(20, "item")))
    return Decontaminator(with_clashing_columns(table(spark, items, ITEMS_SCHEMA)))


def test_flags_reparameterised_questions_but_not_near_misses(spark, decontaminator):
    verbatim = (True, False)
    reparameterised = (True, True)
    clean = (False, False)
    expected = {
        QUESTION: verbatim,
        QUESTION.lower(): verbatim,
        QUESTION.upper().replace(" ", " |\n"): verbatim,
        " ".join(QUESTION.split()[3:17]): verbatim,
        QUESTION_TEMPLATE.format(
            "Éva", "1,250.5", "km", "Omar", "Éva", "seven", "km"
        ): reparameterised,
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", "Carl", 4, "yards"): clean,
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Ann", "Bob", 3, "km"): clean,
        QUESTION_TEMPLATE.format("Ann", "many", "km", "Bob", "Ann", "few", "km"): clean,
        " ".join(QUESTION.split()[:12]): clean,
        SHORT_QUESTION: verbatim,
        SHORT_QUESTION.removesuffix(" moons"): clean,
        NUMERIC_QUESTION: verbatim,
        "continue 1 2 3 4 5 6 7 8 9 10 11 12": clean,
        "yes or no": clean,
        generate_text(20, "item"): verbatim,
    }
    docs = create_documents(
        spark,
        [
            (doc_id, f"{generate_text(30, 1)} {text} {generate_text(30, 2)}")
            for doc_id, text in enumerate(expected)
        ],
    )
    report = sorted(decontaminator.report(docs).collect())
    assert (
        dict(
            zip(
                expected,
                ((row.contaminated, row.reparameterised) for row in report),
                strict=True,
            )
        )
        == expected
    )


def test_multi_word_number_fills_one_slot(spark):
    # These questions are synthetic test data.
    eggs_template = (
        "a farmer packs {} eggs in a crate and later finds that all {} eggs are broken"
    )
    counting_question = "what comes after one two three ten twenty thirty forty"
    items = table(
        spark,
        [(1, eggs_template.format("forty-two", "forty-two")), (2, counting_question)],
        ITEMS_SCHEMA,
    )
    expected = {
        eggs_template.format("Forty Two", "forty - two"): (True, False),
        eggs_template.format(9, 9): (True, True),
        eggs_template.format("3 million", "3 million"): (True, True),
        eggs_template.format("two hundred sixty-five", "two hundred sixty five"): (
            True,
            True,
        ),
        eggs_template.format("sixty-five", "sixty-four"): (False, False),
        eggs_template.format("6 5", "6 5"): (False, False),
        counting_question: (True, False),
        "two dozen": (False, False),
    }
    report = sorted(
        Decontaminator(items)
        .report(create_documents(spark, enumerate(expected)))
        .collect()
    )
    assert (
        dict(
            zip(
                expected,
                ((row.contaminated, row.reparameterised) for row in report),
                strict=True,
            )
        )
        == expected
    )


def test_locates_leak_at_end_of_long_text(spark, decontaminator):
    (leak,) = decontaminator.leaks(
        create_documents(spark, [(7, f"{generate_text(200_000, 0)} {QUESTION}")])
    ).collect()
    assert (leak.doc_id, leak.item_id, leak.start, leak.end, leak.consistency) == (
        7,
        1,
        200_000,
        200_025,
        1,
    )


def test_long_fully_contaminated_text_fits_in_memory(spark, decontaminator):
    (row,) = decontaminator.report(
        create_documents(spark, [(1, " ".join([QUESTION] * 2_000))])
    ).collect()
    assert (row.n_items, row.n_windows, row.reparameterised) == (1, 13 * 2_000, False)


def test_verbatim_match_windows_are_not_shuffled(spark, monkeypatch):
    item = generate_text(1_012, "item")
    shuffled_row_counts = []

    def spy_materialized(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialized(df)

    monkeypatch.setattr(decontamination, "materialized", spy_materialized)
    docs = create_documents(
        spark,
        enumerate(
            [item] * 50
            + [QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", "Ann", 4, "km")]
        ),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
        leaks = (
            Decontaminator(table(spark, [(1, item), (2, QUESTION)], ITEMS_SCHEMA))
            .leaks(docs)
            .collect()
        )
    assert sorted((leak.item_id, leak.windows) for leak in leaks) == [
        (1, 1_000)
    ] * 50 + [(2, 13)]
    assert 0 < sum(shuffled_row_counts) < 2_000


def test_non_broadcast_index_finds_same_leaks(spark, decontaminator, monkeypatch):
    partial_copy = QUESTION_TEMPLATE.format(
        "Tom", 13, "miles", "Mary", "Tom", 5, "miles"
    )
    docs = create_documents(
        spark,
        [
            (1, QUESTION),
            (1, partial_copy),
            (None, f"{partial_copy} {SHORT_QUESTION}"),
            (2, "fine"),
        ],
    )
    expected = decontaminator.leaks(docs).collect()
    assert sorted((leak.windows, leak.verbatim) for leak in expected) == [
        (1, 1),
        (13, 10),
        (13, 10),
        (13, 13),
    ]
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert sorted(map(repr, decontaminator.leaks(docs).collect())) == sorted(
            map(repr, expected)
        )


def test_report_does_not_rescan_text_when_ids_are_unique(
    spark, decontaminator, tmp_path
):
    create_documents(
        spark, [(1, "fine"), (2, QUESTION), (None, SHORT_QUESTION)]
    ).write.parquet(str(tmp_path / "docs"))
    report = decontaminator.report(spark.read.parquet(str(tmp_path / "docs")))
    assert "ReadSchema: struct<doc_id:bigint>" in get_physical_plan(
        report
    ) and "text:string" not in get_physical_plan(report)
    assert {row.doc_id: row.n_windows for row in report.collect()} == {
        1: 0,
        2: 13,
        None: 1,
    }


def test_null_id_rows_are_reported_separately_when_other_ids_are_unique(
    spark, decontaminator
):
    report = decontaminator.report(
        create_documents(spark, [(1, "fine"), (None, "fine"), (None, QUESTION)])
    ).collect()
    assert sorted(row.n_windows for row in report) == [0, 0, 13]


def test_finds_full_leak_span_at_any_offset(spark, decontaminator):
    reparameterised = QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", "Ann", 4, "km")
    starts = range(530)
    docs = create_documents(
        spark,
        [
            (start, f"{generate_text(start, 0)} {reparameterised} {SHORT_QUESTION}")
            for start in starts
        ],
    )
    leaks = (
        decontaminator.leaks(docs)
        .select("item_id", "doc_id", "start", "end", "windows")
        .collect()
    )
    expected = [(1, pos, pos, pos + 25, 13) for pos in starts] + [
        (2, pos, pos + 25, pos + 34, 1) for pos in starts
    ]
    assert sorted(map(tuple, leaks)) == expected


def test_items_sharing_a_template_do_not_mask_each_other(spark):
    filler = generate_text(20, "filler")
    items = [
        (item_id, f"Tom {filler} {name}") for item_id, name in enumerate(["Tom", "Ann"])
    ]
    docs = create_documents(spark, [(1, f"Tom {filler} Ann"), (2, f"Eve {filler} Eve")])
    assert (
        Decontaminator(table(spark, items, ITEMS_SCHEMA)).keep_clean(docs).collect()
        == []
    )


def test_reports_all_items_sharing_a_template(spark):
    questions = [
        QUESTION_TEMPLATE.format(
            "Tom", number, "miles", "Mary", "Tom", number % 49, "miles"
        )
        for number in range(50)
    ]
    items = table(spark, [*enumerate(questions), (50, questions[7])], ITEMS_SCHEMA)
    texts = [
        " ".join(questions),
        questions[7],
        QUESTION_TEMPLATE.format("Ann", 99, "km", "Bob", "Ann", 99, "km"),
    ]
    decontaminator = Decontaminator(items)
    docs = create_documents(spark, enumerate(texts))
    report = sorted(decontaminator.report(docs).collect())
    assert [(row.n_items, row.reparameterised) for row in report] == [
        (51, False),
        (2, False),
        (51, True),
    ]
    assert sorted(
        leak.item_id
        for leak in decontaminator.leaks(docs).where("doc_id = 1").collect()
    ) == [7, 50]


def test_shared_template_is_checked_over_full_alignment(spark):
    other_question = QUESTION_TEMPLATE.format("Eve", 8, "km", "Omar", "Eve", 9, "km")
    items = table(
        spark,
        [(1, QUESTION), (2, other_question), (3, f"{other_question} Explain why.")],
        ITEMS_SCHEMA,
    )
    near_miss = QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", "Carl", 4, "yards")
    docs = create_documents(
        spark,
        enumerate(
            [
                near_miss,
                QUESTION_TEMPLATE.format(
                    "Eve", 1, "km", "Omar", "Eve", 2, "km"
                ).lower(),
            ]
        ),
    )
    assert [row.text for row in Decontaminator(items).keep_clean(docs).collect()] == [
        near_miss
    ]


def test_flags_reparameterised_questions_that_are_mostly_slots(spark):
    # These questions are synthetic test data.
    race_template = (
        "{} ran {} km in {} minutes. {} ran {} km in {} minutes. Who ran faster?"
    )
    conversion_template = (
        "Convert {} km {} meters to feet and {} hours {} minutes to seconds"
    )
    lengths_template = "{} cm, " * 8
    items = [
        race_template.format("Tom", 5, 20, "Ann", 3, 15),
        conversion_template.format(1, 2, 3, 4),
        lengths_template.format(*range(8)),
        NUMERIC_QUESTION,
    ]
    items.append("continue 1 4 9 16 25 36 49 64 81 100 121 144")
    expected = dict.fromkeys(items, (True, False)) | {
        race_template.format("Bob", 8, 40, "Eve", 6, 25): (True, True),
        race_template.format("Bob", 8, 4, "Eve", 6, 2)
        .replace("km", "miles")
        .replace("minutes", "hours"): (True, True),
        conversion_template.format(5, 6, 7, 8): (True, True),
        race_template.format("Bob", 8, 8, "Bob", 8, 8): (False, False),
        lengths_template.format(*range(10, 18)): (False, False),
        "continue 1 2 3 4 5 6 7 8 9 10 11 12": (False, False),
    }
    decontaminator = Decontaminator(table(spark, enumerate(items), ITEMS_SCHEMA))
    report = sorted(
        decontaminator.report(create_documents(spark, enumerate(expected))).collect()
    )
    assert (
        dict(
            zip(
                expected,
                ((row.contaminated, row.reparameterised) for row in report),
                strict=True,
            )
        )
        == expected
    )


def test_title_case_copy_counts_as_verbatim(spark, decontaminator):
    leaks = decontaminator.leaks(
        create_documents(spark, [(1, QUESTION.title()), (2, SHORT_QUESTION.title())])
    ).collect()
    assert sorted((leak.item_id, leak.windows, leak.verbatim) for leak in leaks) == [
        (1, 13, 13),
        (2, 1, 1),
    ]


def test_edge_case_rows_are_classified_by_their_own_text(spark, decontaminator):
    clean_rows = [(1, None), (2, ""), (3, "fine"), (3, "fine"), (None, "fine too")]
    docs = with_clashing_columns(
        create_documents(
            spark, [*clean_rows, (3, QUESTION), (None, QUESTION), (None, QUESTION)]
        )
    )
    assert sorted(map(repr, decontaminator.keep_clean(docs).collect())) == sorted(
        map(repr, docs.collect()[:5])
    )
    assert (
        sorted(row.contaminated for row in decontaminator.report(docs).collect())
        == [False] * 5 + [True] * 3
    )


def test_duplicate_rows_do_not_inflate_report_counts(spark, decontaminator):
    report = decontaminator.report(
        create_documents(spark, [(1, QUESTION)] + [(2, QUESTION)] * 3)
    ).collect()
    assert [(row.n_items, row.n_windows, row.reparameterised) for row in report] == [
        (1, 13, False)
    ] * 4


def test_handles_empty_inputs(spark, decontaminator):
    assert decontaminator.report(create_documents(spark, [])).collect() == []
    assert (
        Decontaminator(table(spark, [], ITEMS_SCHEMA))
        .keep_clean(create_documents(spark, [(1, QUESTION)]))
        .count()
        == 1
    )


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_root
):
    docs, items = (
        pd.read_parquet(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected_ids = {
        row.doc_id
        for row in docs.itertuples()
        if any(item in row.text for item in items.text)
    }
    report = benchmark_contamination(spark, str(data_root / "sf0.01")).collect()
    assert (
        len(report) == len(docs)
        and {row.doc_id for row in report if row.contaminated} == expected_ids != set()
    )

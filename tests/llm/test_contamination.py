"""Tests for detecting verbatim and modified benchmark items in documents. All items are synthetic."""

from tablewright.llm import jobs
from tablewright.llm.contamination import Decontaminator
from tests.llm.corpus import DOC_SCHEMA, collect_by_id, generate_text, read_parquet_rows

QUESTION_TEMPLATE = "{} walks {} to the market and then {} gives {} of the apples to {}. How many apples does {} have left?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "3 miles", "Tom", "five", "Ann", "Tom")
SHORT_BENCHMARK_ITEM = "What is the largest known moon?"
UNSPACED_BENCHMARK_ITEM = "世界で一番高い山はどこにありますか"


def test_flags_documents_containing_benchmark_items(spark, rough_dir):
    items = [
        item["text"].casefold() for item in read_parquet_rows(rough_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: (row["text"] or "").casefold()
        for row in read_parquet_rows(rough_dir, "documents")
    }
    report = collect_by_id(jobs.contamination_report(spark, rough_dir))
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {doc_id: row.n_items for doc_id, row in report.items()} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == (row.n_items > 0) for row in report.values())


def test_flags_reparameterised_items_only_if_substitutions_are_consistent(
    table, either_join
):
    cases = {
        f"{generate_text(1)} {BENCHMARK_ITEM} {generate_text(2)}": (3, False),
        BENCHMARK_ITEM.upper(): (3, False),
        BENCHMARK_ITEM.lower().replace(" ", " |\n"): (3, False),
        QUESTION_TEMPLATE.format(
            "Priya", "1,200.5 km", "Priya", "12", "Lars", "Priya"
        ): (3, True),
        QUESTION_TEMPLATE.format("Ann", "3 miles", "Ann", "five", "Tom", "Ann"): (
            3,
            True,
        ),
        BENCHMARK_ITEM.replace("the apples", "the ripe apples"): (3, False),
        " ".join(BENCHMARK_ITEM.split()[2:15]): (3, False),
        f"so {SHORT_BENCHMARK_ITEM} none": (4, False),
        f"問題：{UNSPACED_BENCHMARK_ITEM}。": (5, False),
        QUESTION_TEMPLATE.format("Priya", "7 km", "Lars", "12", "Kim", "Noor"): None,
        QUESTION_TEMPLATE.format(
            "Priya", "7 km", "Priya", "12", "Priya", "Priya"
        ): None,
        " ".join(BENCHMARK_ITEM.split()[:9]): None,
        "What is the largest known ocean?": None,
        "yes or no": None,
        "9 8 7 6 5 4 3 2 1": None,
    }
    items = [
        (7, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, SHORT_BENCHMARK_ITEM),
        (5, UNSPACED_BENCHMARK_ITEM),
        (6, "yes or no"),
        (8, "1 2 3 4 5 6 7 8 9"),
    ]
    docs_df = table(DOC_SCHEMA, *enumerate(cases))
    benchmark_df = table("item_id long, text string", *items, (None, None))
    flagged_rows = Decontaminator().flag(docs_df, benchmark_df).collect()
    assert {
        row.text: (row.item_id, row.reparameterised) if row.contaminated else None
        for row in flagged_rows
    } == cases


def test_detects_name_substitutions_with_different_word_counts(table, either_join):
    trade_template = (
        "{0} sells a kite to {1} and {1} pays {0} later, so {0} thanks {1} with a cake."
    )
    loan_template = "When {0} lends a ladder to {1} then {1} owes {0} a favour that {0} soon forgets."
    items = [
        (1, trade_template.format("Tom", "Ann")),
        (2, loan_template.format("Eva Lind", "Old Bill Hay")),
    ]
    cases = {
        trade_template.format("Mary Jo Smith", "Jean-Luc O'Neil"): (1, 1.0, True),
        f"{generate_text(1)}\n{loan_template.format('Kim', 'Noor')} {generate_text(2)}": (
            2,
            1.0,
            True,
        ),
        f"Exercise {items[0][1]}": (1, 1.0, False),
        items[1][1].lower(): (2, 1.0, False),
        trade_template.format("Mary Jo Smith", "Mary Jo Smith"): (None, 0.0, False),
        "Mary Jo Smith": (None, 0.0, False),
    }
    flagged_df = Decontaminator().flag(
        table(DOC_SCHEMA, *enumerate(cases)), table("item_id long, text string", *items)
    )
    assert {
        row.text: (row.item_id, row.item_share, row.reparameterised)
        for row in flagged_df.collect()
    } == cases
